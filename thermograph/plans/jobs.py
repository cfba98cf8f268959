"""One job per report, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the Parquet tables ``station_readings``,
``reading_lines`` and ``sensor_documents``.  Jobs that store tables write
them under a fresh run folder (see ``thermograph.session.new_run_dir``) and
return what they stored, read back, so the caller sees exactly the written
rows.  Every job returns a lazy DataFrame; the caller runs the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators import aggregates as agg
from thermograph.operators import climate
from thermograph.operators import extremes as ext
from thermograph.operators import lookup, ordering, quantiles, rollup, series, suspects
from thermograph.operators.joins import join_small, materialize
from thermograph.plans.full_run import run_full_report
from thermograph.schema import DOCUMENTS_TABLE, LINES_TABLE, READINGS_TABLE, YEAR
from thermograph.session import new_run_dir, table_path
from thermograph.sources import collection, lines as src_lines, readings as src_readings, revisions
from thermograph.sources.scan import spread

# The lookup the reports run by default: one year and one exact temperature.
LOOKUP_YEAR = 2010
LOOKUP_TEMPERATURE = 25.0


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return src_readings.read_readings(spark, table_path(data_dir, READINGS_TABLE))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, LINES_TABLE)).select(
        "file_name", "line_no", "received_at", "line"), keys=("file_name", "line_no"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection.read_documents(spark, table_path(data_dir, DOCUMENTS_TABLE))


# Readings: gate, lookups and plain aggregates.

def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted readings (quality at least 0.95), repeats kept."""
    return agg.quality_gate(_readings(spark, data_dir))


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of every reading in 2010 at exactly 25.0 degrees, any quality."""
    return lookup.station_lookup(_readings(spark, data_dir), LOOKUP_YEAR, LOOKUP_TEMPERATURE)


def trusted_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of every trusted reading in 2010 at exactly 25.0 degrees."""
    return lookup.trusted_station_lookup(_readings(spark, data_dir), LOOKUP_YEAR,
                                         LOOKUP_TEMPERATURE)


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trusted temperature per year, ordered by year."""
    return agg.yearly_mean(_readings(spark, data_dir))


def preview_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows of the yearly trusted mean in year order."""
    means = agg.quality_gate(_readings(spark, data_dir)).groupBy(YEAR).agg(
        F.avg("temperature").alias("avg_temp"))
    return agg.preview(means, [F.asc_nulls_first(YEAR)], 20)


def yearly_max_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature per year over all readings."""
    return agg.yearly_max_min(_readings(spark, data_dir))


def station_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's highest trusted temperature in each year."""
    return agg.station_peaks(_readings(spark, data_dir))


def max_of_station_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the highest of the stations' trusted peaks."""
    return agg.max_of_station_peaks(_readings(spark, data_dir))


def station_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: counts, trusted count, mean and extremes."""
    return agg.station_year_stats(_readings(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readings and the span of years they cover."""
    return agg.station_coverage(_readings(spark, data_dir))


def untrusted_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: readings passing, failing or lacking the quality gate."""
    return agg.untrusted_share_by_year(_readings(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trusted mean under the thresholds 0.90, 0.95 and 0.99."""
    return agg.threshold_sensitivity(_readings(spark, data_dir))


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct reading."""
    return agg.distinct_readings(_readings(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that occur more than once, with their number of copies."""
    return agg.duplicate_readings(_readings(spark, data_dir))


def approx_distinct_stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of stations reporting per year."""
    return agg.approx_distinct_stations(_readings(spark, data_dir))


def yearly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median trusted temperature per year."""
    return quantiles.yearly_median(_readings(spark, data_dir))


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of trusted temperatures per year."""
    return quantiles.approx_yearly_quantiles(_readings(spark, data_dir))


# Readings: extremes and the stations reaching them.

def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hottest and one coldest station per year, ties to the smallest id."""
    return ext.yearly_extremes(_readings(spark, data_dir))


def hottest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station at its year's highest temperature."""
    return ext.hottest_stations(_readings(spark, data_dir))


def coldest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station at its year's lowest temperature."""
    return ext.coldest_stations(_readings(spark, data_dir))


def hottest_stations_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations at each year's highest temperature in year, then station order."""
    return ordering.sort_by_year_station(ext.hottest_stations(_readings(spark, data_dir)))


def extreme_stations_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations at each year's highest and lowest temperature, tagged by side."""
    return ext.extreme_stations_both(_readings(spark, data_dir))


def hottest_trusted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted readings at the trusted maximum, once per station and quality."""
    return ext.hottest_trusted_readings(_readings(spark, data_dir))


def hottest_trusted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with a trusted reading at the year's trusted maximum."""
    return ext.hottest_trusted_stations(_readings(spark, data_dir))


def top_station_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose trusted yearly peak is the highest of their year."""
    return ext.top_station_peaks(_readings(spark, data_dir))


def top_k_station_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the ten stations with the highest trusted peaks, ties kept."""
    return ext.top_k_station_peaks(_readings(spark, data_dir), k=10)


def readings_at_yearly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading equal to its year's maximum, repeats kept."""
    return ext.readings_at_yearly_max(_readings(spark, data_dir))


def annotate_hottest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its year's hottest station and temperature."""
    return ext.annotate_hottest(_readings(spark, data_dir))


def annotate_coldest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its year's coldest station and temperature."""
    return ext.annotate_coldest(_readings(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: counts, trusted mean, extremes with first stations, trusted max."""
    return ext.yearly_summary(_readings(spark, data_dir))


def untrusted_maximum_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years whose maximum comes only from untrusted readings."""
    return ext.untrusted_maximum_years(_readings(spark, data_dir))


def station_hottest_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: years it held the yearly maximum, first and last."""
    return ext.station_hottest_year_counts(_readings(spark, data_dir))


def trusted_variant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: both readings of the trusted-hottest question compared."""
    return ext.trusted_variant_check(_readings(spark, data_dir))


def readings_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings by year, then temperature."""
    return ordering.readings_sorted(_readings(spark, data_dir))


# The stored readings table.

def readings_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings partitioned by year and read them back."""
    target = new_run_dir(spark, "readings_table")
    src_readings.write_readings_table(_readings(spark, data_dir), target, mode="overwrite")
    return src_readings.scan_readings_table(spark, target)


def record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every reading as a JSON line, null fields kept; the records written."""
    target = new_run_dir(spark, "record_export")
    src_readings.export_records(_readings(spark, data_dir), target)
    return spark.read.text(target).select(F.col("value").alias("record"))


# Uploaded lines.

def ingest_lines_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines permissively into a year-partitioned readings table.

    The number of rows written is stored beside the table.
    """
    run = new_run_dir(spark, "ingested_readings")
    parsed = src_lines.parsed_readings(_lines(spark, data_dir))
    rows = src_readings.write_readings_table(parsed, f"{run}/readings", mode="append",
                                             extra_columns=src_lines.LINE_KEY)
    spark.createDataFrame([(rows,)], "rows long").write.parquet(f"{run}/row_count")
    return _read_line_readings(spark, f"{run}/readings")


def _read_line_readings(spark: SparkSession, path: str) -> DataFrame:
    """A table written from lines; the schema is given, as a table may have no row."""
    stored = spark.read.schema("file_name string, line_no int, station_id bigint, temperature double, "
                               f"quality double, {YEAR} int").parquet(path)
    return stored.select("file_name", "line_no", "station_id", YEAR, "temperature", "quality")


def ingest_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files whose every non-blank line is well formed."""
    lines = _lines(spark, data_dir)
    run = new_run_dir(spark, "strict_ingest")
    verdicts = materialize(src_lines.file_verdicts(lines))
    verdicts.write.parquet(f"{run}/file_report")
    src_readings.write_readings_table(src_lines.accepted_readings(lines, verdicts),
                                      f"{run}/readings", mode="append",
                                      extra_columns=src_lines.LINE_KEY)
    return _read_line_readings(spark, f"{run}/readings")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines strict loading rejects, with the first reason, in their own table."""
    target = new_run_dir(spark, "quarantine")
    src_lines.quarantined_lines(_lines(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


def reupload_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files that repeat an earlier file line for line."""
    return src_lines.reuploaded_files(_lines(spark, data_dir))


def revised_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files that resend most of an earlier file, with lines added, changed or dropped."""
    return revisions.revised_files(_lines(spark, data_dir))


def lines_to_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines: store parsed readings, then a per-year report."""
    run = new_run_dir(spark, "lines_report")
    parsed = src_lines.parsed_readings(_lines(spark, data_dir))
    src_readings.write_readings_table(parsed, f"{run}/readings", mode="append",
                                      extra_columns=src_lines.LINE_KEY)
    stored = src_readings.scan_readings_table(spark, f"{run}/readings")
    report = ext.yearly_summary(stored).select(
        YEAR, "readings", "avg_temp", "max_temp", "max_station_id", "min_temp",
        "min_station_id")
    report.write.parquet(f"{run}/report")
    return spark.read.parquet(f"{run}/report").orderBy(YEAR)


def yearly_extremes_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly hottest and coldest station from raw lines, ids kept as text."""
    return ext.yearly_extremes(src_lines.text_id_readings(_lines(spark, data_dir)))


def hottest_stations_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations at each year's highest temperature, ids kept as text."""
    return ext.hottest_stations(src_lines.text_id_readings(_lines(spark, data_dir)))


# The stored document collection.

def collection_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trusted temperature per year over every stored document."""
    return agg.yearly_mean(_documents(spark, data_dir))


def collection_yearly_mean_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trusted temperature per year over each file's latest load."""
    return agg.yearly_mean(collection.current_content(_documents(spark, data_dir)))


def collection_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, coldest and hottest stored document's station and temperature."""
    return ext.yearly_extremes(_documents(spark, data_dir))


def collection_extreme_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations at each year's stored maximum and minimum, tagged by side."""
    return ext.extreme_stations_both(_documents(spark, data_dir))


def collection_hottest_trusted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations at each year's trusted stored maximum."""
    return ext.hottest_trusted_stations(_documents(spark, data_dir))


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored load: file, documents, insert times and latest flag."""
    return collection.load_run_summary(_documents(spark, data_dir))


def full_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded lines and write every yearly report; the run's manifest."""
    return run_full_report(spark, _lines(spark, data_dir), new_run_dir(spark, "full_report"))


def reupload_adjusted_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trusted mean from uploaded lines, re-uploaded copies left out.

    A file that repeats an earlier file line for line would count its
    readings twice; its lines are removed (anti join on the counted list of
    copies) before the lines are parsed and averaged.
    """
    lines = _lines(spark, data_dir)
    copies = src_lines.reuploaded_files(lines).select("file_name")
    originals = join_small(lines, copies, ["file_name"], how="left_anti")
    return agg.yearly_mean(src_lines.parsed_readings(originals))


def collection_current_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly coldest and hottest station over each source file's latest load."""
    return ext.yearly_extremes(collection.current_content(_documents(spark, data_dir)))


def station_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, station): reading counts, trusted counts and sum, extremes."""
    return rollup.station_year_rollup(_readings(spark, data_dir))


def late_upload_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload files that revise years earlier uploads had already reported."""
    return src_lines.late_upload_years(_lines(spark, data_dir))


def collection_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that each repeated load of a file added, corrected or dropped."""
    return collection.load_changes(_documents(spark, data_dir))


# Stations over the years.

def yearly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each year deviates from the stations' own 1961-1990 normals."""
    return climate.yearly_anomaly(_readings(spark, data_dir))


def station_records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how many stations set a record high or low of their own."""
    return climate.station_records_by_year(_readings(spark, data_dir))


def station_reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's unbroken periods of reporting years."""
    return climate.station_reporting_periods(_readings(spark, data_dir))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each station has warmed, in degrees per decade, and whether that could be chance."""
    return series.station_trends(_readings(spark, data_dir))


def missing_year_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated temperature of every station in the years it has no trusted readings for."""
    return series.missing_year_estimates(_readings(spark, data_dir))


def homogenized_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means of every station, corrected for shifts of its level against all others."""
    return series.homogenized_series(_readings(spark, data_dir))


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set readings that are implausible for their station apart from all others; the suspect ones."""
    run = new_run_dir(spark, "suspect_readings")
    flagged = suspects.flag_suspects(_readings(spark, data_dir))
    flagged.where("suspect").drop("suspect").write.parquet(f"{run}/suspect")
    src_readings.write_readings_table(flagged.where("not suspect"), f"{run}/readings")
    return spark.read.parquet(f"{run}/suspect")
