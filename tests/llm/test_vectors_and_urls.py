"""Nearest neighbours against brute force, and verdicts on made-up addresses."""

from collections import defaultdict

import numpy as np

from lapse.llm.neighbours import nearest_neighbours
from lapse.llm.url_filters import judge_urls, path_templates


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 24)) + rng.standard_normal((12, 24))[rng.integers(0, 12, 1500)] * 2
    vectors[200:260] = vectors[200]
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, "x", 0), (5100, [0.0] * 24, "x", 0), (5200, [None] + [1.0] * 23, "x", 0), (5300, [float("nan")] * 24, "x", 0), (5400, [1.0], "x", 0), (None, [1.0] * 24, "x", 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cell string, rank int")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 1500, 100):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1500), away)) if i != query][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(abs(s - away[i]) < 1e-9 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(order))
        if query == 200:
            assert [i for _, i, _ in own] == list(range(201, 211))
    assert len(found) == 150 and hits >= 0.9 * 150
    few = nearest_neighbours(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert len(few) == 2
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_rules_and_templates(spark):
    urls = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://www.example.net/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://b.org/fr/2": ("b.org", "/fr/2", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://h?x=/net/": ("h", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "://É.net/a#b": ("É.net", "/a", "net/", "block"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_known_pages(spark):
    rows = [(i, f"http://shop.test/{'ads' if i % 2 else 'news'}/{i}/page{i % 7}") for i in range(200)]
    rules = [("block", "shop.test", f"/ads/{i}/") for i in range(1, 150, 2)] + [("allow", "shop.test", f"/news/{i}/") for i in range(0, 150, 2)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule IS NULL").collect()
    assert found and all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in found)


def test_verdicts_do_not_depend_on_the_number_of_pages(spark):
    sections = {"de": 6, "en": 4, "fr": 2, "es": 1}
    urls = [f"http://blog.example.com/{s}/{i}{'/' * (i % 2)}" for s, n in sections.items() for i in range(n)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    many = pages.selectExpr("page_id", "url", "explode(sequence(1, 10)) AS copy")
    want = {(i, "block" if "/de/" in url else "allow") for i, url in enumerate(urls)}
    for rows in (pages, many):
        found = judge_urls(rows).collect()
        assert len(found) == rows.count() and {(r.page_id, r.verdict) for r in found} == want
    # Two blocked addresses are too little to go by, also if many pages have them.
    urls = [f"http://shop.test/ads/{i}" for i in range(3)]
    pages = spark.createDataFrame([(i % 3, urls[i % 3]) for i in range(300)], "page_id long, url string")
    found = judge_urls(pages, [("block", "shop.test", f"/ads/{i}") for i in range(2)]).where("rule IS NULL")
    assert {r.verdict for r in found.collect()} == {"allow"}


def test_deep_sections_have_verdicts_of_their_own(spark):
    rows = [(i, f"http://shop.test/a/b/c/{'ads' if i % 2 else 'news'}/{i}") for i in range(40)]
    rules = [("block" if i % 2 else "allow", "shop.test", f"/a/b/c/{'ads' if i % 2 else 'news'}/{i}") for i in range(10, 30)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule IS NULL").collect()
    assert found and all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in found)


def test_user_names_become_wildcards(spark):
    # Made-up users of a made-up site, all with the same two folders.
    users = ["ana", "ben", "cleo", "dov", "eva", "finn", "gil", "hana"]
    urls = [f"http://home.test/users/{u}/{folder}/{i}" for u in users for folder in ("ads", "photos") for i in range(3)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "home.test", f"/users/{u}/ads/") for u in users[:4]] + [("allow", "home.test", "/users/hana/ads/0")]
    for rows in (pages, pages.selectExpr("page_id", "url", "explode(sequence(1, 5)) AS copy")):
        found = judge_urls(rows, rules).collect()
        assert {r.template for r in found} == {"/users/*/ads/*", "/users/*/photos/*"}
        # A known good page of one user speaks for this user's others.
        blocked = {u for u in users if u != "hana"}
        assert all((r.verdict == "block") == ("/ads/" in r.path and r.path.split("/")[2] in blocked) for r in found if r.rule is None)
    # One blocked user is no reason to block the others, however many pages and folders they have.
    found = judge_urls(pages, rules[:1]).where("rule IS NULL").collect()
    assert {r.verdict for r in found} == {"allow"}


def brute_force_templates(paths):
    """Templates of one host's paths, found node by node; for paths without identifiers."""
    out = {}

    def visit(template, members):
        branches = defaultdict(list)
        for path, rest in members:
            if len(rest) < 2:
                out[path] = template + "/*" * len(rest)
            else:
                branches[rest[0]].append((path, rest[1:]))
        below = defaultdict(list)
        for segment, own in branches.items():
            others = {rest[0] for other, rows in branches.items() if other != segment for _, rest in rows} - {""}
            alike = 2 * sum(rest[0] in others for _, rest in own) >= len(own)
            rows = own if alike or len(own) > 1 else [(own[0][0], ["*"])]
            below[template + "/" + ("*" if alike else segment)] += rows
        for name, rows in below.items():
            visit(name, rows)

    visit("", [(path, path.split("/")[1:]) for path in paths])
    return out


def test_templates_equal_a_plain_tree(spark):
    rng = np.random.default_rng(8)
    paths = {"".join("/" + "abcdefgh"[rng.integers(0, 3 + d)] * (d + 1) for d in range(rng.integers(1, 6))) for _ in range(150)} | {"", "/", "//", "/a/"}
    table = spark.createDataFrame([(h, p) for h in ("x", "y") for p in paths], "host string, path string")
    found = path_templates(table).collect()
    want = brute_force_templates(paths)
    assert len(found) == 2 * len(paths) and all(r.template == want[r.path] for r in found)
    assert len(set(want.values())) < len(paths)
