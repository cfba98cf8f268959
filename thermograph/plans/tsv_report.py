"""Every yearly temperature question, answered from a folder of uploaded tab-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators import rollup
from thermograph.operators.aggregates import counted
from thermograph.operators.joins import join_small, materialize
from thermograph.schema import READING_COLUMNS, STATION_ID, TEMPERATURE, TRUSTED_QUALITY, YEAR
from thermograph.sources.lines import file_verdicts, parse_lines
from thermograph.sources.tsv import read_tsv_lines


def yearly_answers(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """(question, year, station_id, temperature) from one pass over the readings.

    ``mean`` has one row a year without a station; ``hottest``, ``coldest``
    and ``hottest_trusted`` list every station at the year's extreme.
    """
    per_station = materialize(rollup.station_year_rollup(counted(readings), min_quality))
    answers = {
        "mean": rollup.yearly_mean_from_rollup(per_station).select(
            YEAR, F.lit(None).cast("long").alias(STATION_ID), F.col("avg_temp").alias(TEMPERATURE)),
        "hottest": rollup.stations_at_extreme(per_station, "max_temp"),
        "coldest": rollup.stations_at_extreme(per_station, "min_temp", largest=False),
        "hottest_trusted": rollup.stations_at_extreme(per_station, "trusted_max"),
    }
    found = None
    for question, answer in answers.items():
        named = answer.select(F.lit(question).alias("question"), YEAR, STATION_ID, TEMPERATURE)
        found = named if found is None else found.unionByName(named)
    return found


def report_tsv_files(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Answer all questions for the files under ``files``, in permissive and in strict mode.

    Permissive takes every line; strict takes only files whose non-blank
    lines all have four well-formed fields.  Which files strict mode accepts
    is written to ``out_dir``/file_report, which must not exist yet; the
    answers come back with their mode.
    """
    lines = read_tsv_lines(spark, files)
    report = f"{out_dir.rstrip('/')}/file_report"
    file_verdicts(lines).write.parquet(report)
    parsed = materialize(parse_lines(lines).select("file_name", *READING_COLUMNS))
    rejected = spark.read.parquet(report).where(~F.col("accepted")).select("file_name")
    accepted = join_small(parsed, rejected, ["file_name"], how="left_anti")
    return (yearly_answers(parsed).select(F.lit("permissive").alias("mode"), "*")
            .unionByName(yearly_answers(accepted).select(F.lit("strict").alias("mode"), "*")))
