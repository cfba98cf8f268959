"""URL parts and rules against plain Python, and a model that learns from rule labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from thermograph.llm.urls import Rule, judge_urls

RULES = [Rule("com", "/", "allow"), Rule("bad.com", "/x/", "block"), Rule("www.bad.com", "/x/", "allow"), Rule("net", "/es/", "block")]


def slow_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for stop in "?#":
        rest = rest.split(stop, 1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def slow_rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def frame(spark, urls):
    return spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(urls)], "page_id long, url string, host string, label string")


def test_parts_and_longest_rule(spark):
    urls = [None, "", "no scheme/path", "http://A.Bad.COM/x/1?q=://#f", "http://www.bad.com/x/", "http://m.www.bad.com/x/y", "http://bad.com",
            "http://notbad.com/x/", "https://é.NET/es/\n2", "x://y://z/es/", "http://com/", "http://a.net?/es/", "http://net/es", "://", "http://a.org/es/"]
    for row in judge_urls(frame(spark, urls), RULES).collect():
        host, path = slow_parts(urls[row.page_id])
        rule = slow_rule(host, path)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.host + rule.path)
        assert row.verdict == rule.verdict if rule else row.verdict in ("allow", "block")


def test_unlisted_urls_follow_the_labelled_ones(spark):
    rng = random.Random(1)

    def word(n):
        return "".join(rng.choice("abcdefgh") for _ in range(n))

    good = [f"http://{word(5)}.%s/{word(6)}" for _ in range(300)]
    bad = [f"http://{word(4)}{rng.randrange(10**9)}.%s/x/{rng.randrange(10**9)}?a=1&b=2&c=3" for _ in range(300)]
    urls = [u % d for u, d in [*[(u, "com") for u in good[:200]], *[(u, "bad.com") for u in bad[:200]], *[(u, "org") for u in good[200:] + bad[200:]]]]
    rows = judge_urls(frame(spark, urls), RULES).where("rule is null").orderBy("page_id").collect()
    right = [r.verdict == ("allow" if i < 100 else "block") for i, r in enumerate(rows)]
    assert len(rows) == 200 and sum(right) > 190 and all(0 <= r.score <= 1 for r in rows)


def test_without_labels_all_are_allowed(spark):
    assert {r.verdict for r in judge_urls(frame(spark, [None, "http://a.org/"]), RULES).collect()} == {"allow"}
    assert judge_urls(frame(spark, []), RULES).count() == 0


def test_a_suffix_with_one_kind_of_label_does_not_decide(spark):
    rng = random.Random(2)
    urls = [f"http://h{rng.randrange(99)}.{end}{rng.randrange(9999)}" for end in ("com/de/", "bad.com/x/", "net/es/", "net/de/") for _ in range(150)]
    rows = judge_urls(frame(spark, urls), RULES).where("rule is null").collect()
    assert len(rows) == 150 and sum(r.verdict == "allow" for r in rows) > 100


def test_repeated_rows_and_very_long_urls(spark):
    urls = ["http://a.org/x"] * 3 + ["http://a.com/", "http://b.bad.com/x/", "http://long.org/" + "ab1/" * 50_000]
    rows = judge_urls(frame(spark, urls).withColumn("suffix", F.lit("x")), RULES).orderBy("page_id").collect()
    assert len(rows) == 6 and len({(r.verdict, r.score) for r in rows[:3]}) == 1 and len(rows[5].path) == 200_001
