"""Column names, types and defaults shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

STATION_ID = "station_id"
YEAR = "year"
TEMPERATURE = "temperature"
QUALITY = "quality"

READING_COLUMNS = (STATION_ID, YEAR, TEMPERATURE, QUALITY)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField(STATION_ID, T.LongType(), True),
        T.StructField(YEAR, T.IntegerType(), True),
        T.StructField(TEMPERATURE, T.DoubleType(), True),
        T.StructField(QUALITY, T.DoubleType(), True),
    ]
)

# A reading counts as trusted when its sensor quality is at least this value.
# Kept as a double: a 32-bit 0.95 is slightly below the 64-bit one.
TRUSTED_QUALITY = 0.95

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("load_run", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        T.StructField(STATION_ID, T.LongType(), True),
        T.StructField(YEAR, T.IntegerType(), True),
        T.StructField(TEMPERATURE, T.DoubleType(), True),
        T.StructField(QUALITY, T.DoubleType(), True),
    ]
)

DOCUMENT_COLUMNS = tuple(f.name for f in DOCUMENTS_SCHEMA.fields)

# Table names inside a data folder.
READINGS_TABLE = "station_readings"
LINES_TABLE = "reading_lines"
DOCUMENTS_TABLE = "sensor_documents"
