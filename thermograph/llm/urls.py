"""Verdicts on URLs: listed hosts and paths first, a learned model for all others.

The rules of the list also label the URLs that they fit.  Gradient-boosted
trees learn from a bounded sample of these, by features of the URL's text
alone, and judge the URLs that no rule fits.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from thermograph.operators.joins import materialize

# URLs that the trees are fitted on at most, taken by the hash of the URL.
SAMPLE_URLS = 20_000
FEATURES = ("length", "host_length", "path_length", "host_parts", "depth", "digit_ratio", "entropy", "parameters", "suffix_rate")


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and the start of the path."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both empty without ``://``."""
    found = [F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    return F.translate(found[0], string.ascii_uppercase, string.ascii_lowercase), found[1]


def _best_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits host and path, as a struct of its text and verdict."""
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    def part(chars: Column, c: Column) -> Column:
        share = (F.size(chars) - F.size(F.array_remove(chars, c))) / F.size(chars)
        return -share * F.log2(share)

    return F.transform(F.array(F.split(text, "")), lambda chars: F.aggregate(
        F.array_distinct(chars), F.lit(0.0), lambda total, c: total + part(chars, c)))[0]


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add numbers that describe the text of ``url``, and the suffix of its host."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.select(
        "*", F.length(url).cast("double").alias("length"), F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"), F.size(F.split("host", r"\.")).cast("double").alias("host_parts"),
        F.size(F.array_remove(F.split("path", "/"), "")).cast("double").alias("depth"),
        (F.length(F.regexp_replace(url, "[^0-9]+", "")) / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"),
        _entropy(url).alias("entropy"), F.size(F.array_remove(F.split(query, "[&;]"), "")).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"))


def _suffix_rates(labels: list[Row]) -> dict[str, float]:
    """Share of blocked URLs by suffix, where a suffix has both kinds of labels.

    Shares are rounded to tenths, so that a URL's own label does not show.
    ``labels`` has a row per suffix and verdict, and no more suffixes than rules.
    """
    counts: dict[str, dict[str, int]] = {}
    for r in labels:
        counts.setdefault(r.suffix, {})[r.verdict] = r.n
    return {suffix: round((n["block"] + 5) / (sum(n.values()) + 10), 1) for suffix, n in counts.items() if len(n) == 2}


def _fit(labelled: DataFrame, sample: int) -> GBTClassificationModel:
    """Trees for which both labels weigh the same, whatever the rules happen to list."""
    chosen = materialize(labelled.orderBy(F.xxhash64("url"), "url").limit(sample).select("features", "label"))
    share = min(max(chosen.agg(F.avg("label")).first()[0], 0.01), 0.99)
    weight = F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    return GBTClassifier(maxIter=10, maxDepth=3, seed=1, weightCol="weight").fit(chosen.withColumn("weight", weight))


def judge_urls(pages: DataFrame, rules: list[Rule], sample: int = SAMPLE_URLS) -> DataFrame:
    """Host, path, fitting rule and verdict of every URL.

    ``pages`` needs page_id and url.  Returns page_id, host, path, rule,
    verdict (allow or block) and score, the model's probability of block,
    which is null where a rule decides.  Where all labelled URLs have one
    verdict, all others get it too; without labelled URLs they are allowed.
    Null URLs have an empty host and path and are judged like any other.
    Repeated rows each get the same verdict, and an empty table gives an empty
    result.
    """
    host, path = url_parts(F.col("url"))
    ruled = materialize(pages.select("page_id", "url", host.alias("host"), path.alias("path"))
                        .withColumn("best", _best_rule(rules)))
    counts = {r.verdict: r["count"] for r in ruled.groupBy("best.verdict").count().collect()}
    known = [v for v in ("allow", "block") if counts.get(v)]
    columns = ["page_id", "host", "path", F.col("best.rule").alias("rule")]
    if len(known) < 2 or not counts.get(None):
        return ruled.select(*columns, F.coalesce("best.verdict", F.lit((known or ["allow"])[0])).alias("verdict"),
                            F.lit(None).cast("double").alias("score"))
    featured = lexical_features(ruled)
    rates = _suffix_rates(featured.where("best is not null").groupBy("suffix", "best.verdict").agg(F.count("*").alias("n")).collect())
    rate = F.lit(0.5)
    for suffix, share in rates.items():
        rate = F.when(F.col("suffix") == suffix, share).otherwise(rate)
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured.withColumn("suffix_rate", rate))
    # A suffix whose labels are all alike shows how the rules were chosen, not what sets its URLs apart.
    telling = ready.where(F.col("best").isNotNull() & (F.col("suffix").isin(list(rates)) if rates else F.lit(True)))
    model = _fit(telling.withColumn("label", (F.col("best.verdict") == "block").cast("double")), sample)
    score = F.when(F.col("best").isNull(), vector_to_array("probability")[1])
    return model.transform(ready).select(*columns, F.coalesce("best.verdict", F.when(score > 0.5, "block").otherwise("allow")).alias("verdict"),
                                         score.alias("score"))
