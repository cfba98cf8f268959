"""Jobs over whole stored tables: each takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm import (
    decontaminate,
    fingerprints,
    languages,
    licenses,
    packing,
    phrases,
    quality,
    repeats,
    resampling,
    simhash,
    token_files,
    urls,
    warc,
)
from thermograph.session import table_path

# Hosts and paths that are known to be good or bad.
URL_RULES = [
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=4, radius=4)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048, with a checksum of each piece's ids."""
    pieces = packing.token_pieces(_read(spark, data_dir, "documents"), capacity=2048, end_id=0)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def stored_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list the documents found in them, with checksums."""
    stored = token_files.stored_tokens(_read(spark, data_dir, "documents"), end_id=2)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once bytes of earlier documents' 50-byte strings are cut."""
    cut = repeats.remove_repeats(_read(spark, data_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_documents(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, exactly or nearly."""
    return decontaminate.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives that store equal payloads once, and list the records found in them."""
    return warc.archive(_read(spark, data_dir, "pages"), min_bytes=0).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return urls.judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = languages.fit_languages(docs.where(~held_out))
    return languages.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.scan_licenses(_read(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words of every language."""
    return phrases.mine_collocations(_read(spark, data_dir, "documents"), max_words=3, min_count=10, top=2000)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's distribution, and the tenth of them that is drawn."""
    return resampling.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), percent=10, min_words=20)


def compared_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited version and to the next document."""
    return fingerprints.compare_with_edits(_read(spark, data_dir, "documents"))
