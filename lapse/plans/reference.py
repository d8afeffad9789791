"""Reference SQL stating what the jobs return, for DuckDB over views named like the raw tables.

Each constant is a complete query.  They are written independently of the
Spark plans: sessions use plain row-level windows over every payment, log
attribution uses DuckDB's ``ASOF JOIN``, the monthly grid joins a calendar of
month starts, and decayed means sum explicit (observation, history day)
pairs.  Tests run them next to the jobs and compare results.
"""

from __future__ import annotations

# Study settings: expiry floor, end of study, churn threshold (days), horizon (days).
FLOOR = "DATE '2015-01-01'"
END = "DATE '2017-03-01'"
THRESHOLD = 30
HORIZON = 30


def _parse(c: str) -> str:
    return (
        f"CASE WHEN {c} BETWEEN 10000101 AND 99991231 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


PAYMENT = "payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, is_cancel"

CLEAN_CTE = f"""
parsed AS (
  SELECT *, {_parse('transaction_date')} AS _td, {_parse('membership_expire_date')} AS _ed
  FROM transactions
),
clean AS (
  SELECT msno, {PAYMENT}, _td AS transaction_date, _ed AS membership_expire_date
  FROM parsed
  WHERE _td IS NOT NULL AND _ed IS NOT NULL AND _ed > {FLOOR} AND _td <= _ed
)"""

FLAGS_CTE = f"""{CLEAN_CTE},
ordered AS (
  SELECT *, row_number() OVER (
    PARTITION BY msno ORDER BY transaction_date, membership_expire_date,
      payment_method_id NULLS FIRST, payment_plan_days NULLS FIRST, plan_list_price NULLS FIRST,
      actual_amount_paid NULLS FIRST, is_auto_renew NULLS FIRST, is_cancel NULLS FIRST) AS rn
  FROM clean
),
flagged AS (
  SELECT *, COALESCE(lead(transaction_date) OVER (PARTITION BY msno ORDER BY rn), {END}) AS next
  FROM ordered
),
flags AS (
  SELECT *,
    date_diff('day', membership_expire_date, next) AS days_without_membership,
    date_diff('day', membership_expire_date, next) > {THRESHOLD} AS churn,
    CAST(COALESCE(sum(CASE WHEN date_diff('day', membership_expire_date, next) > {THRESHOLD} THEN 1 ELSE 0 END)
      OVER (PARTITION BY msno ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS session,
    lag(membership_expire_date) OVER (PARTITION BY msno ORDER BY rn) AS prev_expire_date
  FROM flagged
)"""

SESSIONS_CTE = f"""{FLAGS_CTE},
per_session AS (
  SELECT msno, session, min(rn) AS first_rn, max(membership_expire_date) AS max_expiry,
         bool_or(churn) AS churn, max(transaction_date) AS max_transaction_date
  FROM flags GROUP BY msno, session
),
session_rows AS (
  SELECT f.msno, f.session, f.msno || '_' || CAST(f.session AS VARCHAR) AS session_id,
    f.transaction_date AS session_start_date,
    least(p.max_expiry + {THRESHOLD}, {END}) AS session_end_date,
    p.churn, f.prev_expire_date, p.max_transaction_date, f.next, f.days_without_membership,
    f.transaction_date, f.membership_expire_date, {', '.join('f.' + c.strip() for c in PAYMENT.split(','))}
  FROM flags f JOIN per_session p ON f.msno = p.msno AND f.session = p.session AND f.rn = p.first_rn
),
sessions AS (
  SELECT msno, session, session_id, session_start_date, session_end_date, churn,
    date_diff('day', session_start_date, session_end_date) AS duration,
    date_diff('day', lag(session_end_date) OVER (PARTITION BY msno ORDER BY session), session_start_date) AS days_between_subs,
    date_diff('day', min(session_start_date) OVER (PARTITION BY msno), session_start_date) AS days_from_initial_start,
    prev_expire_date, max_transaction_date, next, days_without_membership,
    transaction_date, membership_expire_date, {PAYMENT}
  FROM session_rows
)"""

GRID_CTE = f"""{SESSIONS_CTE},
month_starts AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(session_start_date)) AS TIMESTAMP),
                                     CAST(max(session_end_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS observation_date
  FROM sessions
),
grid AS (
  SELECT s.*, m.observation_date,
    s.churn AS churn_session,
    s.churn AND s.session_end_date < m.observation_date + {HORIZON} AS churn_label,
    date_diff('day', s.session_start_date, m.observation_date) AS age_days_at_obs
  FROM sessions s JOIN month_starts m
    ON m.observation_date > s.session_start_date AND m.observation_date < s.session_end_date
  WHERE s.duration > 0
)"""

TRAINING_CTE = f"""{GRID_CTE},
members AS (
  SELECT msno, city, bd, gender, registered_via, {_parse('registration_init_time')} AS registration_init_time
  FROM members_v3
),
training AS (
  SELECT g.msno, g.session_id, g.observation_date, g.session, g.payment_method_id, g.payment_plan_days,
    g.plan_list_price, g.actual_amount_paid, g.is_auto_renew, g.is_cancel, g.days_between_subs,
    g.days_from_initial_start, m.city, m.bd, m.gender, m.registered_via, m.registration_init_time,
    g.churn_label AS churn
  FROM grid g LEFT JOIN members m ON g.msno = m.msno
)"""

LOGS_CTE = f"""
logs AS (
  SELECT msno, {_parse('date')} AS date, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs
  FROM user_logs WHERE {_parse('date')} IS NOT NULL
)"""

ATTRIBUTED_CTE = f"""{SESSIONS_CTE},{LOGS_CTE},
attributed AS (
  SELECT l.msno, l.date, l.num_25, l.num_50, l.num_75, l.num_985, l.num_100, l.num_unq, l.total_secs,
         s.session_id, s.session_start_date
  FROM (SELECT * FROM logs WHERE msno IN (SELECT msno FROM sessions)) l
  ASOF LEFT JOIN sessions s ON l.msno = s.msno AND l.date >= s.session_start_date
)"""

CLEAN_TRANSACTIONS = f"""WITH {CLEAN_CTE}
SELECT msno, {PAYMENT}, transaction_date, membership_expire_date FROM clean"""

TRANSACTION_CHURN_FLAGS = f"""WITH {FLAGS_CTE}
SELECT msno, {PAYMENT}, transaction_date, membership_expire_date, next, days_without_membership, churn, session
FROM flags"""

SESSIONIZE_TRANSACTIONS = f"""WITH {SESSIONS_CTE}
SELECT * FROM sessions"""

SESSIONIZE_LOGS = f"""WITH {ATTRIBUTED_CTE}
SELECT * FROM attributed"""

LABELLED_GRID_OBSERVATIONS = f"""WITH {GRID_CTE}
SELECT msno, session_id, session, observation_date, session_start_date, session_end_date,
       churn_session, churn_label AS churn, age_days_at_obs
FROM grid"""

TRAINING_TABLE = f"""WITH {TRAINING_CTE}
SELECT * FROM training"""

_COUNTS = ("num_100", "num_985", "num_75", "num_50", "num_25", "num_unq")


def decay_features_sql(cols: tuple[str, ...], half_lives: dict[str, float]) -> str:
    """Per (session, observation): sums, means and decayed means over explicit history pairs."""
    day_cols = ", ".join(f"sum({c}) AS s_{c}, count({c}) AS n_{c}, min({c}) AS x_{c}" for c in cols)
    prev_cols = ", ".join(
        f"lag(CASE WHEN x_{c} IS NOT NULL THEN date END IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY date) AS p_{c}"
        for c in cols
    )
    last_cols = ", ".join(f"max(CASE WHEN x_{c} IS NOT NULL THEN date END) OVER (PARTITION BY o.session_id, o.observation_date) AS tn_{c}" for c in cols)
    aggs = []
    for c in cols:
        aggs.append(f"CAST(COALESCE(sum(s_{c}), 0) AS BIGINT) AS {c}_sum")
        aggs.append(f"sum(s_{c}) / NULLIF(sum(n_{c}), 0) AS {c}_mean")
        for name, h in half_lives.items():
            w = (
                f"power(2.0, -date_diff('day', date, tn_{c}) / {h}) - "
                f"CASE WHEN p_{c} IS NULL THEN 0 ELSE power(2.0, -date_diff('day', p_{c}, tn_{c}) / {h}) END"
            )
            aggs.append(f"sum(CASE WHEN x_{c} IS NOT NULL THEN x_{c} * ({w}) END) AS {c}_{name}")
    return f"""
days AS (
  SELECT session_id, date, {day_cols} FROM attributed WHERE session_id IS NOT NULL GROUP BY session_id, date
),
days_prev AS (SELECT *, {prev_cols} FROM days),
pairs AS (
  SELECT o.session_id, o.observation_date, d.*, {last_cols}
  FROM (SELECT DISTINCT session_id, observation_date FROM grid) o
  JOIN days_prev d ON d.session_id = o.session_id AND d.date < o.observation_date
),
feats AS (
  SELECT session_id AS f_session_id, observation_date AS f_observation_date, {', '.join(aggs)}
  FROM pairs GROUP BY session_id, observation_date
)"""


TEMPORAL_FEATURE_TABLE = f"""WITH {GRID_CTE},{LOGS_CTE},
attributed AS (
  SELECT l.*, s.session_id
  FROM (SELECT * FROM logs WHERE msno IN (SELECT msno FROM sessions)) l
  ASOF LEFT JOIN sessions s ON l.msno = s.msno AND l.date >= s.session_start_date
),{decay_features_sql(_COUNTS, {'3d': 3.0})}
SELECT g.msno, g.session_id, g.observation_date, g.churn_label AS churn,
  {', '.join(f'f.{c}_sum' for c in _COUNTS)},
  {', '.join(f'f.{c}_mean' for c in _COUNTS)},
  {', '.join(f'f.{c}_3d' for c in _COUNTS)}
FROM grid g LEFT JOIN feats f ON g.session_id = f.f_session_id AND g.observation_date = f.f_observation_date"""

DECAYED_USAGE_MULTI_HALF_LIFE = f"""WITH {GRID_CTE},{LOGS_CTE},
attributed AS (
  SELECT l.*, s.session_id
  FROM (SELECT * FROM logs WHERE msno IN (SELECT msno FROM sessions)) l
  ASOF LEFT JOIN sessions s ON l.msno = s.msno AND l.date >= s.session_start_date
),{decay_features_sql(('num_100', 'num_unq'), {'1d': 1.0, '7d': 7.0, '30d': 30.0})}
SELECT g.msno, g.session_id, g.observation_date,
  f.num_100_1d, f.num_100_7d, f.num_100_30d, f.num_unq_1d, f.num_unq_7d, f.num_unq_30d
FROM grid g LEFT JOIN feats f ON g.session_id = f.f_session_id AND g.observation_date = f.f_observation_date"""

_SECS = "CASE WHEN total_secs BETWEEN 0 AND 86400 THEN total_secs END"

SESSION_USAGE_TOTALS = f"""WITH {ATTRIBUTED_CTE},
usage AS (
  SELECT session_id AS u_session_id, count(*) AS log_rows, count(DISTINCT date) AS active_days,
    min(date) AS first_log_date, max(date) AS last_log_date,
    {', '.join(f'sum({c}) AS {c}_sum' for c in ('num_25', 'num_50', 'num_75', 'num_985', 'num_100', 'num_unq'))},
    sum({_SECS}) AS total_secs_sum
  FROM attributed WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT s.session_id, s.msno, COALESCE(u.log_rows, 0) AS log_rows, COALESCE(u.active_days, 0) AS active_days,
  u.first_log_date, u.last_log_date,
  {', '.join(f'CAST(COALESCE(u.{c}_sum, 0) AS BIGINT) AS {c}_sum' for c in ('num_25', 'num_50', 'num_75', 'num_985', 'num_100', 'num_unq'))},
  COALESCE(u.total_secs_sum, 0.0) AS total_secs_sum
FROM sessions s LEFT JOIN usage u ON s.session_id = u.u_session_id"""

LOG_COVERAGE_BY_USER = f"""WITH {ATTRIBUTED_CTE}
SELECT a.msno,
  count(*) FILTER (WHERE a.session_id IS NULL) AS logs_before_first_session,
  count(*) FILTER (WHERE a.session_id IS NOT NULL AND a.date <= s.session_end_date) AS logs_in_session,
  count(*) FILTER (WHERE a.session_id IS NOT NULL AND a.date > s.session_end_date) AS logs_after_session_end
FROM attributed a LEFT JOIN sessions s ON a.session_id = s.session_id
GROUP BY a.msno"""

DAILY_ACTIVE_USERS = f"""WITH {LOGS_CTE}
SELECT date, count(DISTINCT msno) AS active_users, count(*) AS log_rows,
  CAST(COALESCE(sum(num_100), 0) AS BIGINT) AS plays_full, COALESCE(sum({_SECS}), 0.0) AS secs
FROM logs GROUP BY date"""

ACTIVITY_HISTOGRAM = f"""WITH {ATTRIBUTED_CTE},
users AS (SELECT msno AS u_msno, min(date) AS first_date FROM attributed GROUP BY msno HAVING count(*) >= 2)
SELECT msno, CAST(first_date + CAST(3 * floor(date_diff('day', first_date, date) / 3) AS INTEGER) AS DATE) AS bin_start,
  CAST(COALESCE(sum(num_unq), 0) AS BIGINT) AS num_unq_sum, count(*) AS log_rows
FROM attributed JOIN users ON msno = u_msno
GROUP BY msno, first_date, floor(date_diff('day', first_date, date) / 3)"""

USER_SESSION_SUMMARY = f"""WITH {SESSIONS_CTE}
SELECT msno, count(*) AS n_sessions, count(*) FILTER (WHERE churn) AS n_churned,
  min(session_start_date) AS first_session_start, max(session_end_date) AS last_session_end,
  CAST(sum(duration) AS BIGINT) AS subscribed_days, arg_max(churn, session) AS last_session_churned
FROM sessions GROUP BY msno"""

MONTHLY_CHURN_RATE = f"""WITH {SESSIONS_CTE}
SELECT CAST(date_trunc('month', session_end_date) AS DATE) AS month, count(*) AS sessions_ending,
  count(*) FILTER (WHERE churn) AS churned,
  count(*) FILTER (WHERE churn) / count(*) AS churn_rate, avg(duration) AS mean_duration
FROM sessions WHERE duration > 0 GROUP BY 1"""

PLAN_CHURN_RATES = f"""WITH {SESSIONS_CTE}
SELECT payment_plan_days, is_auto_renew, count(*) AS sessions, count(*) FILTER (WHERE churn) AS churned,
  count(*) FILTER (WHERE churn) / count(*) AS churn_rate, avg(duration) AS mean_duration
FROM sessions WHERE duration > 0 GROUP BY 1, 2"""

CHURN_BY_REGISTRATION_CHANNEL = f"""WITH {SESSIONS_CTE}
SELECT m.registered_via, count(*) AS sessions, count(*) FILTER (WHERE s.churn) AS churned,
  count(*) FILTER (WHERE s.churn) / count(*) AS churn_rate
FROM sessions s LEFT JOIN members_v3 m ON s.msno = m.msno
WHERE s.duration > 0 GROUP BY 1"""

SESSION_GAP_HISTOGRAM = f"""WITH {SESSIONS_CTE}
SELECT CAST(30 * floor(days_between_subs / 30) AS BIGINT) AS bin_start, count(*) AS sessions,
  count(*) FILTER (WHERE churn) AS churned
FROM sessions WHERE days_between_subs IS NOT NULL GROUP BY 1"""

DUPLICATE_TRANSACTIONS = f"""SELECT msno, {PAYMENT}, transaction_date, membership_expire_date, count(*) AS copies
FROM transactions GROUP BY ALL HAVING count(*) >= 2"""

TRANSACTION_QUALITY_REPORT = f"""WITH reasons(reason, ord) AS (VALUES
  ('missing_msno', 0), ('invalid_transaction_date', 1), ('invalid_expire_date', 2),
  ('expire_before_floor', 3), ('expire_before_transaction', 4), ('exact_copy', 5), ('valid', 6)),
numbered AS (
  SELECT *, {_parse('transaction_date')} AS td, {_parse('membership_expire_date')} AS ed,
    row_number() OVER (PARTITION BY msno, {PAYMENT}, transaction_date, membership_expire_date) AS copy_no
  FROM transactions
),
labelled AS (
  SELECT CASE WHEN msno IS NULL THEN 'missing_msno'
    WHEN td IS NULL THEN 'invalid_transaction_date'
    WHEN ed IS NULL THEN 'invalid_expire_date'
    WHEN ed <= {FLOOR} THEN 'expire_before_floor'
    WHEN ed < td THEN 'expire_before_transaction'
    WHEN copy_no > 1 THEN 'exact_copy' ELSE 'valid' END AS reason
  FROM numbered
)
SELECT r.reason, (SELECT count(*) FROM labelled l WHERE l.reason = r.reason) AS rows
FROM reasons r ORDER BY r.ord"""

VALIDATE_USER_LOGS = f"""WITH reasons(reason, ord) AS (VALUES
  ('invalid_date', 0), ('missing_value', 1), ('negative_count', 2), ('secs_out_of_range', 3),
  ('unique_exceeds_plays', 4), ('exact_copy', 5), ('valid', 6)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY msno, date, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs) AS copy_no
  FROM user_logs
),
labelled AS (
  SELECT CASE WHEN {_parse('date')} IS NULL THEN 'invalid_date'
    WHEN num_25 IS NULL OR num_50 IS NULL OR num_75 IS NULL OR num_985 IS NULL OR num_100 IS NULL
      OR num_unq IS NULL OR total_secs IS NULL THEN 'missing_value'
    WHEN least(num_25, num_50, num_75, num_985, num_100, num_unq) < 0 THEN 'negative_count'
    WHEN total_secs < 0 OR total_secs > 86400 THEN 'secs_out_of_range'
    WHEN num_unq > num_25 + num_50 + num_75 + num_985 + num_100 THEN 'unique_exceeds_plays'
    WHEN copy_no > 1 THEN 'exact_copy' ELSE 'valid' END AS reason
  FROM numbered
)
SELECT r.reason, (SELECT count(*) FROM labelled l WHERE l.reason = r.reason) AS rows
FROM reasons r ORDER BY r.ord"""

DATASET_OVERVIEW = f"""
SELECT 'transactions' AS table_name, count(*) AS rows, count(DISTINCT msno) AS distinct_msno,
  min({_parse('transaction_date')}) AS min_date, max({_parse('transaction_date')}) AS max_date,
  count(*) FILTER (WHERE transaction_date IS NOT NULL AND {_parse('transaction_date')} IS NULL) AS invalid_dates
FROM transactions
UNION ALL
SELECT 'user_logs', count(*), count(DISTINCT msno), min({_parse('date')}), max({_parse('date')}),
  count(*) FILTER (WHERE date IS NOT NULL AND {_parse('date')} IS NULL)
FROM user_logs
UNION ALL
SELECT 'members_v3', count(*), count(DISTINCT msno), min({_parse('registration_init_time')}),
  max({_parse('registration_init_time')}),
  count(*) FILTER (WHERE registration_init_time IS NOT NULL AND {_parse('registration_init_time')} IS NULL)
FROM members_v3
UNION ALL
SELECT 'train', count(*), count(DISTINCT msno), NULL::DATE, NULL::DATE, NULL::BIGINT FROM train"""

_HASH = "CAST(concat('0x', substr(md5({text}), 1, 15)) AS BIGINT)"

OBSERVATIONS_UNIFORM = f"""WITH {SESSIONS_CTE},
draws AS (
  SELECT s.msno, s.session_id, s.session_start_date, s.duration,
    CAST(least(floor(s.duration / 30), 3) AS BIGINT) AS n_draw, CAST(d.i AS BIGINT) AS draw
  FROM sessions s, range(3) d(i)
  WHERE s.duration > 0 AND d.i <= least(floor(s.duration / 30), 3)
)
SELECT msno, session_id, draw, duration, n_draw,
  {_HASH.format(text="'0:' || session_id || ':' || CAST(draw AS VARCHAR)")} % duration AS sampled_duration,
  CAST(session_start_date + CAST({_HASH.format(text="'0:' || session_id || ':' || CAST(draw AS VARCHAR)")} % duration AS INTEGER) AS DATE) AS observation_date
FROM draws"""

OBSERVATIONS_FIRST = f"""WITH {SESSIONS_CTE}
SELECT msno, session_id, session_start_date AS observation_date, duration AS sampled_duration, duration
FROM sessions"""

LABEL_PREVALENCE = f"""WITH {TRAINING_CTE}
SELECT count(*) AS rows, count(*) FILTER (WHERE churn) AS positives, count(DISTINCT msno) AS users,
  count(DISTINCT session_id) AS sessions,
  CASE WHEN count(*) > 0 THEN round_even(count(*) FILTER (WHERE churn) / count(*), 4) END AS prevalence
FROM training"""

OBSERVATION_DATES = f"""WITH {TRAINING_CTE}
SELECT observation_date, count(*) AS rows, count(*) FILTER (WHERE churn) AS positives, count(DISTINCT msno) AS users
FROM training GROUP BY observation_date"""

def folds_cte(table: str = "training") -> str:
    """CTEs ``cutoffs`` and ``folded`` over a relation with observation_date and churn."""
    return f"""
dates AS (SELECT DISTINCT observation_date AS d FROM {table}),
ranked AS (SELECT d, row_number() OVER (ORDER BY d DESC) AS r FROM dates),
cutoffs AS (
  SELECT d AS cutoff, CAST(row_number() OVER (ORDER BY d) - 1 AS BIGINT) AS fold
  FROM ranked WHERE r BETWEEN 2 AND 6
),
folded AS (
  SELECT c.fold, c.cutoff, t.*, t.observation_date <= c.cutoff AS is_train
  FROM cutoffs c, {table} t
)"""


_FOLDS_CTE = f"""{TRAINING_CTE},{folds_cte()}"""

BACKTEST_FOLDS = f"""WITH {_FOLDS_CTE}
SELECT fold, cutoff, count(*) FILTER (WHERE is_train) AS n_train, count(*) FILTER (WHERE NOT is_train) AS n_test,
  count(*) FILTER (WHERE is_train AND churn) AS train_positives,
  count(*) FILTER (WHERE NOT is_train AND churn) AS test_positives
FROM folded GROUP BY fold, cutoff"""


def fold_metrics_sql(scored: str, extra_select: str = "", extra_join: str = "") -> str:
    """Fold metrics from a relation ``scored(fold, score, y)``."""
    return f"""
per_score AS (
  SELECT fold, score, sum(y) AS pos, sum(1 - y) AS neg, sum((score - y) * (score - y)) AS sq, count(*) AS n
  FROM {scored} GROUP BY fold, score
),
cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
  FROM per_score WINDOW w AS (PARTITION BY fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
metrics AS (
  SELECT fold,
    round_even(sum(sq) / sum(n), 4) AS brier,
    CASE WHEN sum(pos) * sum(neg) > 0 THEN round_even(sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)), 4) END AS roc_auc,
    CASE WHEN sum(pos) > 0 THEN round_even(sum(CASE WHEN pos > 0 THEN pos * tp / (tp + fp) ELSE 0 END) / sum(pos), 4) END AS average_precision
  FROM cum GROUP BY fold
),
sizes AS (
  SELECT fold, cutoff, count(*) FILTER (WHERE is_train) AS n_train, count(*) FILTER (WHERE NOT is_train) AS n_test
  FROM folded GROUP BY fold, cutoff
)
SELECT s.fold, s.cutoff, s.n_train, s.n_test{extra_select}, m.brier, m.roc_auc, m.average_precision
FROM sizes s LEFT JOIN metrics m ON s.fold = m.fold {extra_join}
ORDER BY s.fold"""


BASELINE_BACKTEST = f"""WITH {_FOLDS_CTE},
prev AS (SELECT fold AS p_fold, avg(CAST(churn AS INTEGER)) AS train_prevalence FROM folded WHERE is_train GROUP BY fold),
scored AS (
  SELECT f.fold, p.train_prevalence AS score, CAST(f.churn AS INTEGER) AS y
  FROM folded f JOIN prev p ON f.fold = p.p_fold WHERE NOT f.is_train
),{fold_metrics_sql('scored', ', p.train_prevalence', 'LEFT JOIN prev p ON s.fold = p.p_fold')}"""

PLAN_RATE_BACKTEST = f"""WITH {_FOLDS_CTE},
overall AS (SELECT fold AS o_fold, avg(CAST(churn AS INTEGER)) AS rate FROM folded WHERE is_train GROUP BY fold),
per_plan AS (
  SELECT fold AS pp_fold, payment_plan_days AS pp_plan, avg(CAST(churn AS INTEGER)) AS rate
  FROM folded WHERE is_train GROUP BY fold, payment_plan_days
),
scored AS (
  SELECT f.fold, COALESCE(pp.rate, o.rate) AS score, CAST(f.churn AS INTEGER) AS y
  FROM folded f
  LEFT JOIN per_plan pp ON f.fold = pp.pp_fold AND f.payment_plan_days IS NOT DISTINCT FROM pp.pp_plan
  JOIN overall o ON f.fold = o.o_fold
  WHERE NOT f.is_train
),{fold_metrics_sql('scored')}"""

LAST_LOG_BEFORE_OBSERVATION = f"""WITH {GRID_CTE},{LOGS_CTE},
log_days AS (SELECT msno, date, max(num_100) AS last_num_100 FROM logs GROUP BY msno, date),
probe AS (SELECT msno, session_id, observation_date, observation_date - 1 AS probe_date FROM grid)
SELECT p.msno, p.session_id, p.observation_date, d.date AS last_log_date,
  date_diff('day', d.date, p.observation_date) AS days_since_last_log, d.last_num_100
FROM probe p ASOF LEFT JOIN log_days d ON p.msno = d.msno AND p.probe_date >= d.date"""

SURVIVAL_TARGETS = f"""WITH {SESSIONS_CTE}
SELECT msno, session_id, CASE WHEN churn THEN 1 ELSE 0 END AS event, CAST(duration AS DOUBLE) AS duration,
  {{'e': churn, 't': CAST(duration AS DOUBLE)}} AS target
FROM sessions WHERE duration > 0"""

COHORT_SAMPLE = f"""WITH {TRAINING_CTE},
users AS (SELECT DISTINCT msno FROM training),
cohort AS (
  SELECT msno AS c_msno FROM users
  ORDER BY {_HASH.format(text="'0:' || msno")}, msno LIMIT 50000
)
SELECT msno, session_id, observation_date, churn FROM training JOIN cohort ON msno = c_msno"""

SAMPLE_SESSION_USERS = f"""WITH {SESSIONS_CTE},
drawn AS (
  SELECT msno, session_id FROM sessions
  ORDER BY {_HASH.format(text="'0:' || session_id")}, session_id LIMIT 20
)
SELECT msno, count(*) AS draws FROM drawn
WHERE msno IN (SELECT msno FROM user_logs) GROUP BY msno"""

EVENT_ASOF_LAST_PURCHASE = """WITH ev AS (
  SELECT event_id, user_id, CAST(ts AS TIMESTAMP) AS ts FROM events
),
purchases AS (
  SELECT user_id, CAST(ts AS TIMESTAMP) AS ts, arg_max(event_id, (event_id, value)) AS purchase_event_id,
         arg_max(value, (event_id, value)) AS purchase_value
  FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY user_id, CAST(ts AS TIMESTAMP)
)
SELECT e.event_id, e.user_id, e.ts, p.purchase_event_id, p.ts AS purchase_ts, p.purchase_value
FROM ev e ASOF LEFT JOIN purchases p ON e.user_id = p.user_id AND e.ts >= p.ts"""

UNIFORM_LABELLED_OBSERVATIONS = f"""WITH uniform AS (
{OBSERVATIONS_UNIFORM}
), {SESSIONS_CTE.lstrip()}
SELECT u.msno, u.session_id, u.draw, u.observation_date, s.churn AS churn_session,
  s.churn AND s.session_end_date < u.observation_date + {HORIZON} AS churn,
  date_diff('day', s.session_start_date, u.observation_date) AS age_days_at_obs
FROM uniform u JOIN sessions s ON u.session_id = s.session_id"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "clean_transactions": CLEAN_TRANSACTIONS,
    "transaction_churn_flags": TRANSACTION_CHURN_FLAGS,
    "sessionize_transactions": SESSIONIZE_TRANSACTIONS,
    "sessionize_logs": SESSIONIZE_LOGS,
    "stream_attribute_logs": SESSIONIZE_LOGS,
    "incremental_session_upsert": SESSIONIZE_TRANSACTIONS,
    "labelled_grid_observations": LABELLED_GRID_OBSERVATIONS,
    "training_table": TRAINING_TABLE,
    "temporal_feature_table": TEMPORAL_FEATURE_TABLE,
    "decayed_usage_multi_half_life": DECAYED_USAGE_MULTI_HALF_LIFE,
    "session_usage_totals": SESSION_USAGE_TOTALS,
    "log_coverage_by_user": LOG_COVERAGE_BY_USER,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "activity_histogram": ACTIVITY_HISTOGRAM,
    "user_session_summary": USER_SESSION_SUMMARY,
    "monthly_churn_rate": MONTHLY_CHURN_RATE,
    "plan_churn_rates": PLAN_CHURN_RATES,
    "churn_by_registration_channel": CHURN_BY_REGISTRATION_CHANNEL,
    "session_gap_histogram": SESSION_GAP_HISTOGRAM,
    "duplicate_transactions": DUPLICATE_TRANSACTIONS,
    "transaction_quality_report": TRANSACTION_QUALITY_REPORT,
    "validate_user_logs": VALIDATE_USER_LOGS,
    "dataset_overview": DATASET_OVERVIEW,
    "observations_uniform": OBSERVATIONS_UNIFORM,
    "observations_first": OBSERVATIONS_FIRST,
    "uniform_labelled_observations": UNIFORM_LABELLED_OBSERVATIONS,
    "label_prevalence": LABEL_PREVALENCE,
    "observation_dates": OBSERVATION_DATES,
    "last_log_before_observation": LAST_LOG_BEFORE_OBSERVATION,
    "survival_targets": SURVIVAL_TARGETS,
    "cohort_sample": COHORT_SAMPLE,
    "sample_session_users": SAMPLE_SESSION_USERS,
    "event_asof_last_purchase": EVENT_ASOF_LAST_PURCHASE,
}

EVENT_POINT_IN_TIME_FEATURES = """WITH ev AS (
  SELECT event_id, user_id, CAST(ts AS TIMESTAMP) AS ts, value FROM events
),
times AS (
  SELECT user_id, ts, count(*) AS n_rows, sum(value) AS s, count(value) AS n, min(value) AS x
  FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts
),
times_prev AS (
  SELECT *, lag(CASE WHEN x IS NOT NULL THEN ts END IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts) AS p
  FROM times
),
points AS (SELECT DISTINCT user_id, ts FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL),
pairs AS (
  SELECT q.user_id AS q_user, q.ts AS q_ts, h.*,
    max(CASE WHEN h.x IS NOT NULL THEN h.ts END) OVER (PARTITION BY q.user_id, q.ts) AS tn
  FROM points q JOIN times_prev h ON h.user_id = q.user_id AND h.ts < q.ts
),
feats AS (
  SELECT q_user, q_ts, sum(n_rows) AS prior_events,
    CASE WHEN sum(n) > 0 THEN sum(s) END AS prior_value_sum,
    sum(s) / NULLIF(sum(n), 0) AS prior_value_mean,
    sum(CASE WHEN x IS NOT NULL THEN x * (
      power(2.0, -(epoch_us(tn) - epoch_us(ts)) / 3600e6)
      - CASE WHEN p IS NULL THEN 0 ELSE power(2.0, -(epoch_us(tn) - epoch_us(p)) / 3600e6) END) END) AS prior_value_decay_1h
  FROM pairs GROUP BY q_user, q_ts
)
SELECT e.event_id, e.user_id, e.ts, f.prior_events, f.prior_value_sum, f.prior_value_mean, f.prior_value_decay_1h
FROM ev e LEFT JOIN feats f ON e.user_id = f.q_user AND e.ts = f.q_ts"""

POINT_IN_TIME_USER_STATS = f"""WITH {GRID_CTE},{LOGS_CTE},
points AS (SELECT DISTINCT msno AS p_msno, observation_date AS p_date FROM grid),
hist AS (
  SELECT p.p_msno, p.p_date, l.date, l.num_100,
    max(l.date) OVER (PARTITION BY p.p_msno, p.p_date) AS last_date
  FROM points p JOIN logs l ON l.msno = p.p_msno AND l.date < p.p_date
),
stats AS (
  SELECT p_msno, p_date,
    count(num_100) AS num_100_count, count(*) AS num_100_len,
    count(*) FILTER (WHERE num_100 IS NULL) AS num_100_null_count,
    count(DISTINCT num_100) + max(CASE WHEN num_100 IS NULL THEN 1 ELSE 0 END) AS num_100_n_unique,
    min(num_100) AS num_100_min, max(num_100) AS num_100_max,
    quantile_cont(num_100, 0.5) AS num_100_median,
    stddev_samp(num_100) AS num_100_std, var_samp(num_100) AS num_100_var,
    max(num_100) FILTER (WHERE date = last_date) AS num_100_last
  FROM hist GROUP BY p_msno, p_date
)
SELECT g.msno, g.session_id, g.observation_date, s.num_100_count, s.num_100_len, s.num_100_null_count,
  s.num_100_n_unique, s.num_100_min, s.num_100_max, s.num_100_median, s.num_100_std, s.num_100_var, s.num_100_last
FROM grid g LEFT JOIN stats s ON g.msno = s.p_msno AND g.observation_date = s.p_date"""

SESSION_OVERLAY = f"""WITH {ATTRIBUTED_CTE},
users AS (SELECT msno AS u_msno, min(date) AS first_date FROM attributed GROUP BY msno HAVING count(*) >= 2),
bins AS (
  SELECT msno, CAST(first_date + CAST(3 * floor(date_diff('day', first_date, date) / 3) AS INTEGER) AS DATE) AS bin_start,
    CAST(COALESCE(sum(num_unq), 0) AS BIGINT) AS num_unq_sum
  FROM attributed JOIN users ON msno = u_msno
  GROUP BY msno, first_date, floor(date_diff('day', first_date, date) / 3)
)
SELECT b.msno, b.bin_start, b.num_unq_sum, s.session_id, s.churn
FROM bins b LEFT JOIN sessions s
  ON b.msno = s.msno AND b.bin_start <= s.session_end_date AND b.bin_start + 2 >= s.session_start_date"""

CUMULATIVE_INCIDENCE = f"""WITH {SESSIONS_CTE},
recs AS (SELECT is_auto_renew, CAST(duration AS DOUBLE) AS t, CASE WHEN churn THEN 1 ELSE 0 END AS e FROM sessions WHERE duration > 0),
per_time AS (
  SELECT is_auto_renew, t, count(*) AS leaving, sum(e) AS d FROM recs GROUP BY is_auto_renew, t
),
risk AS (
  SELECT *, sum(leaving) OVER (PARTITION BY is_auto_renew ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM per_time
),
ev AS (SELECT * FROM risk WHERE d > 0),
surv AS (
  SELECT *, CASE WHEN sum(CASE WHEN d = n THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
    ELSE exp(sum(CASE WHEN d < n THEN ln(1 - d / n) ELSE 0 END) OVER w) END AS survival
  FROM ev WINDOW w AS (PARTITION BY is_auto_renew ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
jumps AS (
  SELECT *, COALESCE(lag(survival) OVER (PARTITION BY is_auto_renew ORDER BY t), 1.0) * d / n AS jump FROM surv
)
SELECT is_auto_renew, t AS time, CAST(n AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS events, survival,
  least(sum(jump) OVER (PARTITION BY is_auto_renew ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) AS incidence
FROM jumps"""

REFERENCE_SQL.update(
    {
        "event_point_in_time_features": EVENT_POINT_IN_TIME_FEATURES,
        "point_in_time_user_stats": POINT_IN_TIME_USER_STATS,
        "session_overlay": SESSION_OVERLAY,
        "cumulative_incidence": CUMULATIVE_INCIDENCE,
    }
)

BACKTEST_SUMMARY = f"""WITH folds AS ({BASELINE_BACKTEST}),
long AS (
  SELECT 'brier' AS metric, 0 AS ord, brier AS v FROM folds
  UNION ALL SELECT 'roc_auc', 1, roc_auc FROM folds
  UNION ALL SELECT 'average_precision', 2, average_precision FROM folds
)
SELECT metric, avg(v) AS mean, stddev_pop(v) AS std,
  CASE WHEN avg(v) IS NOT NULL THEN printf('%.4f ± %.4f', avg(v), stddev_pop(v)) END AS summary
FROM long GROUP BY metric, ord ORDER BY ord"""

MONTHLY_FEATURE_REFRESH = f"""WITH full_table AS ({TEMPORAL_FEATURE_TABLE})
SELECT session_id, observation_date, num_100_sum, num_100_mean, num_100_3d, num_unq_sum, num_unq_mean, num_unq_3d
FROM full_table WHERE observation_date = (SELECT max(observation_date) FROM full_table)"""

_ENCODED_NUMERIC = (
    "session", "payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
    "is_auto_renew", "is_cancel", "days_between_subs", "days_from_initial_start", "city", "bd", "registered_via",
)

ENCODE_TRAINING_FEATURES = f"""WITH {TRAINING_CTE},
genders AS (
  SELECT gender AS g, CAST(row_number() OVER (ORDER BY gender) - 1 AS DOUBLE) AS code
  FROM (SELECT DISTINCT gender FROM training WHERE gender IS NOT NULL)
)
SELECT t.session_id, t.observation_date,
  {', '.join(f'CAST(t.{c} AS DOUBLE) AS {c}' for c in _ENCODED_NUMERIC)},
  g.code AS gender,
  CAST(year(t.registration_init_time) AS DOUBLE) AS registration_year,
  CAST(month(t.registration_init_time) AS DOUBLE) AS registration_month,
  CAST(day(t.registration_init_time) AS DOUBLE) AS registration_day,
  CAST(epoch(CAST(t.registration_init_time AS TIMESTAMP)) AS DOUBLE) AS registration_total_seconds
FROM training t LEFT JOIN genders g ON t.gender = g.g"""

TEMPORAL_LIST_AGGREGATES = f"""WITH {ATTRIBUTED_CTE},
month_starts AS (
  SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(session_start_date)) AS TIMESTAMP),
                                     CAST(max(session_end_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS observation_date
  FROM sessions
),
grid AS (
  SELECT s.msno, s.session_id, m.observation_date
  FROM sessions s JOIN month_starts m
    ON m.observation_date > s.session_start_date AND m.observation_date < s.session_end_date
  WHERE s.duration > 0
),
hist AS (
  SELECT g.session_id, g.observation_date, a.num_100, count(*) AS n
  FROM (SELECT DISTINCT session_id, observation_date FROM grid) g
  JOIN attributed a ON a.session_id = g.session_id AND a.date < g.observation_date AND a.num_100 IS NOT NULL
  GROUP BY g.session_id, g.observation_date, a.num_100
),
shares AS (
  SELECT session_id AS h_session, observation_date AS h_date, num_100,
    n / sum(n) OVER (PARTITION BY session_id, observation_date) AS share
  FROM hist
)
SELECT g.msno, g.session_id, g.observation_date, s.num_100 AS num_100_value, s.share AS num_100_share
FROM grid g LEFT JOIN shares s ON g.session_id = s.h_session AND g.observation_date = s.h_date"""

REFERENCE_SQL.update(
    {
        "monthly_feature_refresh": MONTHLY_FEATURE_REFRESH,
        "temporal_list_aggregates": TEMPORAL_LIST_AGGREGATES,
    }
)

STREAM_USER_USAGE_TOTALS = f"""WITH {LOGS_CTE}
SELECT msno, count(*) AS log_rows, min(date) AS first_date, max(date) AS last_date,
  CAST(COALESCE(sum(num_100), 0) AS BIGINT) AS num_100_total, CAST(COALESCE(sum(num_unq), 0) AS BIGINT) AS num_unq_total
FROM logs GROUP BY msno"""

STREAM_LOG_DEDUP = """SELECT DISTINCT msno, date, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs FROM user_logs"""

STREAM_LATEST_SESSION_PER_USER = f"""WITH {SESSIONS_CTE}
SELECT msno, count(*) AS n_sessions, arg_max(session_id, session) AS session_id,
  arg_max(session_start_date, session) AS session_start_date, arg_max(session_end_date, session) AS session_end_date,
  arg_max(churn, session) AS churn
FROM sessions GROUP BY msno"""

_INCIDENCE_BODY = CUMULATIVE_INCIDENCE.split("WITH ", 1)[1]

CUMULATIVE_INCIDENCE_PREDICT = f"""WITH fitted AS (WITH {_INCIDENCE_BODY}), {TRAINING_CTE.lstrip()},
times(t) AS (VALUES (30.0), (90.0), (180.0), (365.0)),
rows_times AS (
  SELECT tr.session_id, tr.observation_date, tr.is_auto_renew, CAST(t AS DOUBLE) AS time
  FROM training tr, times
)
SELECT r.session_id, r.observation_date, r.time, COALESCE(f.incidence, 0.0) AS incidence
FROM rows_times r ASOF LEFT JOIN fitted f
  ON r.is_auto_renew IS NOT DISTINCT FROM f.is_auto_renew AND r.time >= f.time"""

SURVIVAL_EVENT_TYPES = f"""WITH {SESSIONS_CTE}
SELECT count(DISTINCT CASE WHEN churn THEN 1 END) AS n_event_types FROM sessions WHERE duration > 0"""

INCIDENCE_TIME_GRID = f"""WITH fitted AS (WITH {_INCIDENCE_BODY})
SELECT DISTINCT is_auto_renew, time FROM fitted"""

REFERENCE_SQL.update(
    {
        "stream_user_usage_totals": STREAM_USER_USAGE_TOTALS,
        "stream_log_dedup": STREAM_LOG_DEDUP,
        "stream_latest_session_per_user": STREAM_LATEST_SESSION_PER_USER,
        "cumulative_incidence_predict": CUMULATIVE_INCIDENCE_PREDICT,
        "survival_event_types": SURVIVAL_EVENT_TYPES,
        "incidence_time_grid": INCIDENCE_TIME_GRID,
    }
)

CONVERT_RAW_TABLES = """SELECT 'transactions' AS table_name, count(*) AS row_count, CAST(9 AS BIGINT) AS column_count FROM transactions
UNION ALL SELECT 'user_logs', count(*), 9 FROM user_logs
UNION ALL SELECT 'members_v3', count(*), 6 FROM members_v3
UNION ALL SELECT 'train', count(*), 2 FROM train"""

_UNIFORM_HASH = _HASH.format(text="'0:' || session_id || ':' || CAST(draw AS VARCHAR)")

UNIFORM_OBSERVATION_FEATURES = f"""WITH {SESSIONS_CTE},{LOGS_CTE},
attributed AS (
  SELECT l.*, s.session_id
  FROM (SELECT * FROM logs WHERE msno IN (SELECT msno FROM sessions)) l
  ASOF LEFT JOIN sessions s ON l.msno = s.msno AND l.date >= s.session_start_date
),
draws AS (
  SELECT s.session_id, s.session_start_date, s.session_end_date, s.churn AS churn_session, s.duration,
    CAST(d.i AS BIGINT) AS draw
  FROM sessions s, range(3) d(i)
  WHERE s.duration > 0 AND d.i <= least(floor(s.duration / 30), 3)
),
grid AS (
  SELECT session_id, draw,
    CAST(session_start_date + CAST({_UNIFORM_HASH} % duration AS INTEGER) AS DATE) AS observation_date,
    session_end_date, churn_session
  FROM draws
),{decay_features_sql(('num_100', 'num_unq'), {'3d': 3.0})}
SELECT g.session_id, g.draw, g.observation_date,
  g.churn_session AND g.session_end_date < g.observation_date + {HORIZON} AS churn,
  f.num_100_sum, f.num_100_mean, f.num_100_3d, f.num_unq_sum, f.num_unq_mean, f.num_unq_3d
FROM grid g LEFT JOIN feats f ON g.session_id = f.f_session_id AND g.observation_date = f.f_observation_date"""

REFERENCE_SQL.update(
    {
        "convert_raw_tables": CONVERT_RAW_TABLES,
        "uniform_observation_features": UNIFORM_OBSERVATION_FEATURES,
    }
)

SESSION_SURVIVAL_BY_PLAN = f"""WITH {SESSIONS_CTE},
recs AS (SELECT payment_plan_days, CAST(duration AS DOUBLE) AS t, CASE WHEN churn THEN 1 ELSE 0 END AS e FROM sessions WHERE duration > 0),
per_time AS (SELECT payment_plan_days, t, count(*) AS leaving, sum(e) AS d FROM recs GROUP BY payment_plan_days, t),
risk AS (
  SELECT *, sum(leaving) OVER (PARTITION BY payment_plan_days ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM per_time
),
ev AS (SELECT * FROM risk WHERE d > 0)
SELECT payment_plan_days, t AS time, CAST(n AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS events,
  CASE WHEN sum(CASE WHEN d = n THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
    ELSE exp(sum(CASE WHEN d < n THEN ln(1 - d / n) ELSE 0 END) OVER w) END AS survival
FROM ev WINDOW w AS (PARTITION BY payment_plan_days ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

REFERENCE_SQL["session_survival_by_plan"] = SESSION_SURVIVAL_BY_PLAN

INCIDENCE_BY_CHURN_CAUSE = f"""WITH {SESSIONS_CTE},
recs AS (
  SELECT CAST(duration AS DOUBLE) AS t, churn, EXISTS (
    SELECT 1 FROM flags f WHERE f.msno = s.msno AND f.session = s.session AND f.transaction_date = s.max_transaction_date AND f.is_cancel = 1
  ) AS cancelled
  FROM sessions s WHERE duration > 0
),
ev AS (
  SELECT e.t, (SELECT count(*) FROM recs r WHERE r.t >= e.t) AS n, count(*) AS d,
    count(*) FILTER (cancelled) AS d_cancelled, count(*) FILTER (NOT cancelled) AS d_lapsed
  FROM recs e WHERE churn GROUP BY e.t
),
surv AS (SELECT *, product(1 - d / n) OVER (ORDER BY t) AS survival FROM ev),
prev AS (SELECT *, COALESCE(lag(survival) OVER (ORDER BY t), 1.0) AS s0 FROM surv)
SELECT t AS time, 'cancelled' AS cause, n AS at_risk, d_cancelled AS events, survival, sum(s0 * d_cancelled / n) OVER (ORDER BY t) AS incidence FROM prev
UNION ALL
SELECT t, 'lapsed', n, d_lapsed, survival, sum(s0 * d_lapsed / n) OVER (ORDER BY t) FROM prev"""

COHORT_RETENTION = f"""WITH {SESSIONS_CTE},
alive AS (SELECT * FROM sessions WHERE duration > 0),
users AS (SELECT msno, CAST(date_trunc('month', min(session_start_date)) AS DATE) AS cohort_month FROM alive GROUP BY msno),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM users GROUP BY cohort_month),
months AS (
  SELECT cohort_month, cohort_users, CAST(unnest(generate_series(CAST(cohort_month AS TIMESTAMP) + INTERVAL 1 MONTH,
    CAST({END} AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS d
  FROM sizes
),
there AS (
  SELECT m.cohort_month, m.d, count(DISTINCT a.msno) AS retained
  FROM months m JOIN users u ON u.cohort_month = m.cohort_month
  JOIN alive a ON a.msno = u.msno AND a.session_start_date <= m.d AND m.d < a.session_end_date
  GROUP BY m.cohort_month, m.d
)
SELECT m.cohort_month, date_diff('month', m.cohort_month, m.d) AS months_since, m.cohort_users,
  COALESCE(t.retained, 0) AS retained_users, COALESCE(t.retained, 0) / m.cohort_users AS retention
FROM months m LEFT JOIN there t ON t.cohort_month = m.cohort_month AND t.d = m.d"""

_PAID = ("payment_plan_days", "actual_amount_paid", "is_cancel")

# Days of payments with the day before that has a value, paired with every later observation.
_PAYMENT_PAIRS = f"""WITH {GRID_CTE},
days AS (
  SELECT msno, transaction_date AS day, {', '.join(f'min({c}) AS x_{c}, max({c}) AS y_{c}' for c in _PAID)}
  FROM clean GROUP BY msno, transaction_date
),
lagged AS (
  SELECT *, {', '.join(f'lag(CASE WHEN x_{c} IS NOT NULL THEN day END IGNORE NULLS) OVER (PARTITION BY msno ORDER BY day) AS p_{c}' for c in _PAID)}
  FROM days
),
points AS (SELECT DISTINCT msno, observation_date FROM grid),
pairs AS (
  SELECT p.observation_date, l.*,
    {', '.join(f'max(CASE WHEN x_{c} IS NOT NULL THEN day END) OVER (PARTITION BY l.msno, p.observation_date) AS n_{c}' for c in _PAID)}
  FROM points p JOIN lagged l ON l.msno = p.msno AND l.day < p.observation_date
)"""


def _faded(c: str) -> str:
    return (
        f"sum(x_{c} * (power(2.0, -date_diff('day', day, n_{c}) / 30) - "
        f"COALESCE(power(2.0, -date_diff('day', p_{c}, n_{c}) / 30), 0)))"
    )


PAYMENT_HISTORY_FEATURES = f"""{_PAYMENT_PAIRS},
by_day AS (
  SELECT msno, observation_date, {', '.join(f'arg_min(struct_pack(v := y_{c}), day).v AS {c}_first, arg_max(struct_pack(v := y_{c}), day).v AS {c}_last, {_faded(c)} AS {c}_30d' for c in _PAID)}
  FROM pairs GROUP BY msno, observation_date
),
by_payment AS (
  SELECT p.msno, p.observation_date, {', '.join(f'CAST(COALESCE(sum({c}), 0) AS BIGINT) AS {c}_sum, median({c}) AS {c}_median' for c in _PAID)}
  FROM points p JOIN clean c ON c.msno = p.msno AND c.transaction_date < p.observation_date
  GROUP BY p.msno, p.observation_date
)
SELECT g.msno, g.session_id, g.observation_date, g.churn_label AS churn,
  {', '.join(f'{c}_{op}' for op in ('sum', 'median', 'first', 'last', '30d') for c in _PAID)}
FROM grid g
LEFT JOIN by_day d ON d.msno = g.msno AND d.observation_date = g.observation_date
LEFT JOIN by_payment b ON b.msno = g.msno AND b.observation_date = g.observation_date"""

EVENT_FEATURES_BY_HOUR_BUCKET = """WITH moments AS (
  SELECT msno, played_at AS t, count(*) AS n, sum(secs_played) AS s, count(secs_played) AS c, min(secs_played) AS x
  FROM plays WHERE msno IS NOT NULL AND played_at IS NOT NULL GROUP BY msno, played_at
),
lagged AS (
  SELECT *, lag(CASE WHEN x IS NOT NULL THEN t END IGNORE NULLS) OVER (PARTITION BY msno ORDER BY t) AS p FROM moments
),
pairs AS (
  SELECT m.msno, m.t AS moment, l.*, max(CASE WHEN l.x IS NOT NULL THEN l.t END) OVER (PARTITION BY m.msno, m.t) AS latest
  FROM moments m JOIN lagged l ON l.msno = m.msno AND l.t < m.t
),
feats AS (
  SELECT msno, moment, CAST(sum(n) AS BIGINT) AS n, sum(s) AS s, sum(s) / nullif(sum(c), 0) AS mean,
    sum(x * (power(2.0, -(epoch_us(latest) - epoch_us(t)) / 3600e6) - COALESCE(power(2.0, -(epoch_us(latest) - epoch_us(p)) / 3600e6), 0))) AS decayed
  FROM pairs GROUP BY msno, moment
)
SELECT p.play_id, p.msno, p.played_at, f.n AS prior_plays, f.s AS prior_secs_sum, f.mean AS prior_secs_mean, f.decayed AS prior_secs_decay_1h
FROM plays p LEFT JOIN feats f ON f.msno = p.msno AND f.moment = p.played_at"""

REFERENCE_SQL.update(
    {
        "incidence_by_churn_cause": INCIDENCE_BY_CHURN_CAUSE,
        "cohort_retention": COHORT_RETENTION,
        "payment_history_features": PAYMENT_HISTORY_FEATURES,
        "event_features_by_hour_bucket": EVENT_FEATURES_BY_HOUR_BUCKET,
    }
)
