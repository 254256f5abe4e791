"""Readers for folders of raw files: request CSVs, JSON import files, e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ficharia.operators.requests import REQUEST_FIELDS


def read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: ``file_name``, ``uploaded_at`` (modification time), ``body``.

    Each file is read whole by one task, so the work scales with the file count.
    """
    return (spark.read.text(folder, wholetext=True)
                 .select(F.col("_metadata.file_name").alias("file_name"),
                         F.col("_metadata.file_modification_time").alias("uploaded_at"),
                         F.col("value").alias("body")))


def read_request_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Registration CSV files with a header, every column a string, in file order.

    Quoted fields may hold commas, quotes and line breaks, so the files are
    read in multi-line mode (one task per file). ``line_no`` is the 1-based
    record number within its file; the parser yields a file's records in
    order and ``monotonically_increasing_id`` is increasing within a task.
    Empty fields come back as ''.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
                   .option("escape", '"').option("quote", '"')
                   .option("inferSchema", False).option("encoding", "UTF-8")
                   .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                   .option("emptyValue", "")
                   .schema(", ".join(f"`{c}` STRING" for c in REQUEST_FIELDS)))
    df = reader.csv(folder)
    df = df.select("*", F.col("_metadata.file_name").alias("source_file"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.monotonically_increasing_id().alias("_mid"))
    per_file = Window.partitionBy("source_file").orderBy("_mid")
    return df.select("source_file", F.row_number().over(per_file).cast("bigint").alias("line_no"),
                     "landed_at", *[F.coalesce(c, F.lit("")).alias(c) for c in REQUEST_FIELDS])


def read_mail_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored e-mail file: ``path``, ``received_at``, ``content`` bytes."""
    return (spark.read.format("binaryFile").load(folder)
                 .select(F.col("path"), F.col("modificationTime").alias("received_at"),
                         F.col("content")))
