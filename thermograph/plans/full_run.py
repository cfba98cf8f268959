"""The whole pipeline in one run: ingest uploaded lines, then write every report.

The lines are parsed permissively and stored as the year-partitioned
readings table.  The stored readings are then reduced once to the
(year, station) rollup, which is written too; every yearly report and
station list that per-station summaries can answer is derived from the
rollup, so the readings are scanned twice in all (once for the rollup, once
for the per-quality list) however many reports are written.  Each output
goes to its own folder under the run's output folder, and the run returns a
small manifest: one row per output with its folder and row count (counted
while writing, not by reading again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.operators import extremes as ext
from thermograph.operators import rollup
from thermograph.schema import TRUSTED_QUALITY
from thermograph.sources import lines as src_lines
from thermograph.sources import readings as src_readings

MANIFEST_SCHEMA = T.StructType([T.StructField("output", T.StringType()),
                                T.StructField("path", T.StringType()),
                                T.StructField("rows", T.LongType())])


def reports(readings: DataFrame, per_station: DataFrame,
            min_quality: float = TRUSTED_QUALITY) -> dict[str, DataFrame]:
    """Every yearly report and station list, by name.

    ``per_station`` is the (year, station) rollup of ``readings`` at the same
    quality threshold; only the per-quality list reads ``readings`` itself.
    """
    return {
        "yearly_mean": rollup.yearly_mean_from_rollup(per_station),
        "yearly_extremes": rollup.yearly_extremes_from_rollup(per_station),
        "hottest_stations": rollup.stations_at_extreme(per_station, "max_temp"),
        "coldest_stations": rollup.stations_at_extreme(per_station, "min_temp", largest=False),
        "hottest_trusted_readings": ext.hottest_trusted_readings(readings, min_quality),
        "hottest_trusted_stations": rollup.stations_at_extreme(per_station, "trusted_max"),
        "top_station_peaks": rollup.stations_at_extreme(per_station, "trusted_max",
                                                        value_alias="max_temp"),
        "yearly_summary": rollup.yearly_summary_from_rollup(per_station),
    }


def _write(df: DataFrame, path: str, name: str) -> int:
    observation = Observation(name)
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(observation.get["rows"])


def run_full_report(spark: SparkSession, lines: DataFrame, out_dir: str,
                    min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Ingest ``lines`` into ``out_dir``/readings, then write every report beside it.

    ``out_dir`` must not hold a readings table yet: a run that is tried again
    needs a new folder, so no reading is ever stored twice.
    """
    out_dir = out_dir.rstrip("/")
    table = f"{out_dir}/readings"
    written = [("readings", table,
                src_readings.write_readings_table(src_lines.parsed_readings(lines), table,
                                                  mode="errorifexists",
                                                  extra_columns=src_lines.LINE_KEY))]
    stored = src_readings.scan_readings_table(spark, table)
    rollup_path = f"{out_dir}/station_year_rollup"
    written.append(("station_year_rollup", rollup_path,
                    _write(rollup.station_year_rollup(stored, min_quality), rollup_path,
                           "station_year_rollup")))
    per_station = spark.read.parquet(rollup_path)
    for name, report in reports(stored, per_station, min_quality).items():
        path = f"{out_dir}/{name}"
        written.append((name, path, _write(report, path, name)))
    return spark.createDataFrame(written, MANIFEST_SCHEMA)


def update_rollup(spark: SparkSession, rollup_path: str, lines: DataFrame, out_path: str,
                  min_quality: float = TRUSTED_QUALITY) -> int:
    """Fold newly uploaded lines into a stored rollup, writing the new version.

    The new lines are parsed and reduced to their own rollup, which is
    merged with the stored one; the old readings are not read again.  The
    result goes to ``out_path`` (a new folder; the stored version is only
    read), and the number of (year, station) rows written is returned.
    """
    stored = spark.read.parquet(rollup_path)
    fresh = rollup.station_year_rollup(src_lines.parsed_readings(lines), min_quality)
    return _write(rollup.merge_rollups(stored, fresh), out_path, "updated_rollup")
