"""Listed rules by hand and mined rules on made-up urls."""

from __future__ import annotations

import random
import time

from pitlake.llm import urls


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "id bigint, bad boolean")


def test_longest_listed_rule_wins(spark):
    cases = {"http://a.com/x": ("a.com", "/x", "com/", "allow"),
             "http://A.Example.COM/en/1?q#f": ("a.example.com", "/en/1", "example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "x://b.net/es/?a": ("b.net", "/es/", "net/es/", "block"),
             "x://b.net/es": ("b.net", "/es", None, "allow"),
             "x://com": ("com", "", None, "allow"),
             "no scheme.com/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "a://b://c.com/": ("b:", "//c.com/", None, "allow"), "a\nb://É.org?x": ("É.org", "", None, "allow")}
    df = spark.createDataFrame(list(enumerate(cases)), "page_id bigint, url string")
    got = {r.page_id: tuple(r[1:]) for r in urls.judge_urls(df, labels(spark)).collect()}
    assert got == dict(enumerate(cases.values()))


def test_mined_combination_blocks_unlabelled_urls(spark):
    made = [f"http://{h}.org/{p}/{i}" for h in ("farm", "news") for p in ("ads", "text") for i in range(40)]
    df = spark.createDataFrame(list(enumerate(made)), "page_id bigint, url string")
    seen = [(i, "farm.org/ads" in u) for i, u in enumerate(made) if i % 4]
    got = urls.judge_urls(df, labels(spark, seen + [(None, True), (1, None)])).collect()
    assert {made[r.page_id] for r in got if r.verdict == "block"} == {u for u in made if "farm.org/ads" in u}
    assert len(got) == len(made)


def blocked(spark, made, bad):
    df = spark.createDataFrame(list(enumerate(made)), "page_id bigint, url string")
    got = urls.judge_urls(df, labels(spark, [(i, bad(u)) for i, u in enumerate(made)])).collect()
    assert len(got) == len(made)
    return {made[r.page_id] for r in got if r.verdict == "block"}


def test_deep_segments_host_labels_and_query_keys_count(spark):
    made = [f"http://{h}.a.b.c.d.e.org/a/b/c/d/{p}/{i}?x=1&{q}={i}#f" for i in range(25)
            for h, p, q in (("h", "text", "id"), ("h", "casino", "id"), ("h", "text", "win"), ("bets", "text", "id"))]
    marks = ("/casino/", "&win=", "//bets.")
    assert blocked(spark, made, lambda u: any(m in u for m in marks)) == {u for u in made if any(m in u for m in marks)}


def test_twenty_bad_pages_are_enough_among_many(spark):
    made = [f"http://farm.org/{i}" for i in range(20)] + [f"http://news.org/{i}" for i in range(12000)]
    made += [f"http://{h}.org/{p}/{i}" for h in ("mill", "pond") for p in ("ads", "text") for i in range(20)]
    bad = ("//farm.", "//mill.org/ads/")
    assert blocked(spark, made, lambda u: any(m in u for m in bad)) == {u for u in made if any(m in u for m in bad)}


def test_long_urls_that_share_all_their_tokens(spark):
    deep = "/".join(f"part-{chr(97 + i)}" for i in range(26))
    made = [f"http://{h}.org/{deep}/{p}/{i}" for h in ("farm", "news") for p in ("ads", "text") for i in range(25)]
    assert blocked(spark, made, lambda u: "farm.org" in u and "/ads/" in u) == {
        u for u in made if "farm.org" in u and "/ads/" in u}


def test_many_shared_query_keys(spark):
    """Subsets of thirty keys that most urls carry would never be counted to the end."""
    rng, made, keys = random.Random(6), [], [chr(97 + j) + chr(110 + j // 15) for j in range(30)]
    for i in range(2000):
        query = "&".join(f"{k}=1" for k in keys if rng.random() < (0.95, 0.8, 0.6)[i % 3])
        made.append(f"http://shop.org/{('casino', 'books')[i % 2]}/{('win', 'read')[i // 2 % 2]}/{i}?{query}")
    start = time.monotonic()
    assert blocked(spark, made, lambda u: "/casino/win/" in u) == {u for u in made if "/casino/win/" in u}
    assert time.monotonic() - start < 60


def test_empty_tables_repeated_rows_and_very_many_tokens(spark):
    long = "http://a.test/?" + "&".join(f"x{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(2000))
    pages = spark.createDataFrame([(1, long)] * 2 + [(2, None)], "page_id bigint, url string")
    assert [r.verdict for r in urls.judge_urls(pages, labels(spark, [(1, True), (None, True)])).collect()] == ["allow"] * 3
    assert urls.judge_urls(pages.limit(0), labels(spark)).count() == 0
