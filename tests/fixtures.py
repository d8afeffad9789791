"""Small hand-made tables for golden tests (invented users a to f)."""

TX_SCHEMA = (
    "msno string, payment_method_id bigint, payment_plan_days bigint, plan_list_price bigint, "
    "actual_amount_paid bigint, is_auto_renew bigint, is_cancel bigint, transaction_date bigint, "
    "membership_expire_date bigint"
)

# (tx_id, msno, transaction_date, membership_expire_date); tx_id is stored as payment_method_id.
PAYMENTS = [
    (1, "a", 20160101, 20160131),
    (2, "a", 20160301, 20160331),
    (3, "a", 20160501, 20160531),
    (4, "b", 20170115, 20170215),
    (5, "c", 20160101, 20161231),
    (6, "c", 20160201, 20160201),
    (7, "c", 20160601, 20160701),
    (8, "d", 20141201, 20150101),
    (9, "d", 20160110, 20160109),
    (10, "e", 20170301, 20170401),
    (11, "f", 20160101, 20160601),
    (12, "f", 20160101, 20160101),
    (13, "f", 20160610, 20160710),
]

LOGS = [
    ("a", 20151231, 5),
    ("a", 20160101, 10),
    ("a", 20160104, 20),
    ("a", 20160110, 40),
    ("a", 20160201, 80),
    ("a", 20160501, 7),
    ("a", 20161001, 9),
    ("d", 20160101, 1),
]


def transactions(spark, rows=PAYMENTS):
    return spark.createDataFrame([(m, i, 30, 100, 100, 1, 0, t, e) for i, m, t, e in rows], TX_SCHEMA)


def logs(spark, rows=LOGS):
    full = [(m, d, 0, 0, 0, 0, n, 1, 60.0) for m, d, n in rows]
    return spark.createDataFrame(
        full,
        "msno string, date bigint, num_25 bigint, num_50 bigint, num_75 bigint, num_985 bigint, "
        "num_100 bigint, num_unq bigint, total_secs double",
    )
