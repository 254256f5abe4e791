"""JSON import jobs over the uploaded import files table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.operators import imports as I
from ficharia.operators.requests import REGISTRY_FIELDS
from ficharia.operators.uploads import compare_rows
from ficharia.session import materialize, read_table, run_dir
from ficharia.sinks import snapshots


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "json_imports")


def imported_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every importable file's kept rows; the latest one becomes the current registry."""
    out = run_dir(spark, "import_registry")
    judged = materialize(I.judged_elements(_files(spark, base)), "judged_elements")
    I.failures(judged).write.mode("overwrite").parquet(f"{out}/failed_files")
    I.kept_rows(judged).write.mode("overwrite").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    save_latest(stored, I.latest_file(judged), f"{out}/registry")
    return stored.drop("uploaded_at")


def save_latest(rows: DataFrame, latest: str | None, root: str) -> None:
    """Save the latest importing file's rows as the current registry; without any it stays as it is."""
    if latest is not None:
        snapshots.save_snapshot(rows.filter(F.col("file_name") == latest).select(
            F.col("row_index").alias("pos"), "id", *REGISTRY_FIELDS), root)


def failed_imports(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded import files that cannot be imported, with the reason."""
    return I.failed_files(_files(spark, base))


def coerced_elements(spark: SparkSession, base: str) -> DataFrame:
    """Object elements of importable files as the eleven registry fields."""
    return I.coerce_fields(I.elements(_files(spark, base))).drop("uploaded_at")


def element_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each imported element's id: its own when usable, else its 1-based position."""
    return coerced_elements(spark, base).select("file_name", "ordinal", "id")


def valid_elements(spark: SparkSession, base: str) -> DataFrame:
    """Coerced import rows passing the three basic checks, before CPF dedupe."""
    return I.drop_invalid(I.coerce_fields(I.elements(_files(spark, base)))).select(
        "file_name", "ordinal", "cpf", "email")


def skipped_elements(spark: SparkSession, base: str) -> DataFrame:
    """Import elements the import skips, with the reason."""
    return I.skipped_elements(_files(spark, base))


def replaced_registry(spark: SparkSession, base: str) -> DataFrame:
    """The registry replaced by the latest importable file, saved as a new version."""
    out = run_dir(spark, "replace_registry")
    judged = materialize(I.judged_elements(_files(spark, base)), "judged_elements")
    save_latest(I.kept_rows(judged), I.latest_file(judged), f"{out}/registry")
    return snapshots.load_snapshot(spark, f"{out}/registry").withColumnRenamed("pos", "row_index")


def import_preview(spark: SparkSession, base: str) -> DataFrame:
    """What importing the latest file would add, remove and change in the stored registry, which stays as it is."""
    judged = materialize(I.judged_elements(_files(spark, base)), "judged_elements")
    latest = I.latest_file(judged)
    incoming = I.kept_rows(judged.filter(F.col("file_name") == latest) if latest else judged.limit(0))
    stored = read_table(spark, base, "registry_rows")
    return compare_rows(stored if latest else stored.limit(0), incoming)
