"""Reading the audit's inputs from the files they arrive as.

The jobs take Parquet tables; these readers turn the raw forms into the same
tables: the alert list as a headed CSV, the catalog and the matching history
as saved JSON responses, saved pages as HTML files, report downloads and
archived mail as folders of files.  All are Spark readers with declared
schemas (no inference), so they split and prune like any other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

CATALOG_SCHEMA = StructType([
    StructField("index_code", StringType()),
    StructField("specification", StringType()),
    StructField("delivery_point", StringType()),
    StructField("price_update_url", StringType()),
    StructField("last_index_price", DoubleType()),
    StructField("index_price_end_date", StringType()),
    StructField("index_calculation", StringType()),
    StructField("index_provider_code", StringType()),
    StructField("index_provider_id", StructType([StructField("name", StringType()), StructField("id", LongType())])),
    StructField("unit", StringType()),
    StructField("currency", StringType()),
    StructField("updated_at", TimestampType()),
])

MATCHINGS_SCHEMA = StructType([
    StructField("matching_id", LongType()),
    StructField("chain_index", LongType()),
    StructField("index_details_id", StructType([StructField("index_code", StringType())])),
    StructField("scrape_details_id", StructType([StructField("description", StringType()), StructField("id", LongType())])),
    StructField("created_at", TimestampType()),
])


def read_alerts_csv(spark: SparkSession, path: str) -> DataFrame:
    """The alert list as saved by users: a headed CSV whose header names and
    values may be padded.  Everything stays text; ``clean_alerts`` trims and
    types it (and keeps the first four columns by position)."""
    return spark.read.option("header", True).option("inferSchema", False) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved catalog responses: JSON arrays of series records."""
    return spark.read.schema(CATALOG_SCHEMA).option("multiLine", True).json(path)


def read_matchings_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved matching-history responses: JSON arrays of matching records."""
    return spark.read.schema(MATCHINGS_SCHEMA).option("multiLine", True).json(path)


def read_saved_pages(spark: SparkSession, path: str, spider: str | None = None) -> DataFrame:
    """Saved HTML pages, one file per page, as snapshot rows.

    ``snapshot_id`` is a stable hash of the file path, ``url`` the path,
    ``fetched_at`` the file's modification time and ``html`` its text.
    Files are read whole (``binaryFile``) and decoded as UTF-8.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.xxhash64("path").alias("snapshot_id"),
        F.lit(spider).cast("string").alias("spider"),
        F.col("path").alias("batch_key"),
        F.col("path").alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("modificationTime").alias("loaded_at"),
        F.lit(200).alias("status_code"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )


def read_report_files(spark: SparkSession, path: str, spider: str | None = None) -> DataFrame:
    """Downloaded report files of a folder as ``downloads`` rows."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(spider).cast("string").alias("spider"),
        F.col("path").alias("url"),
        F.col("path"),
        F.col("modificationTime").alias("fetched_at"),
        "content",
    )


def read_mail_folder(spark: SparkSession, path: str, mailbox: str = "INBOX") -> DataFrame:
    """Raw RFC 822 messages (``.eml`` files) as ``mail_archive`` rows.

    Mailbox exports name each file by its sequence number (``000123.eml``);
    that number is the ``message_id`` and so the mailbox order.  A file
    without a number gets a stable hash of its path.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.eml").load(path)
    seq = F.regexp_extract("path", r"([0-9]+)\.eml$", 1)
    return files.select(
        F.coalesce(F.when(seq != "", seq.cast("bigint")), F.xxhash64("path")).alias("message_id"),
        F.lit(mailbox).alias("mailbox"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").alias("raw"),
    )
