"""Keep a registry current from uploaded files: JSON imports replace it, request CSVs add to it.

Files are applied in order of arrival, yet not one after another. An import
wipes out all that was there, so the final registry is the last import's rows
and the requests that came after it. Each request is judged against the rows
of the import in force when it arrived, for all imports at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ficharia.operators import imports as I
from ficharia.operators.numbering import dense_index
from ficharia.operators.registry import TableChanges, first_per_key, next_id_value
from ficharia.operators.requests import ARRIVAL, KEY, REGISTRY_FIELDS, checked_requests, stored_fields
from ficharia.session import materialize
from ficharia.sinks import snapshots

#: The registry with the file, and the line of a CSV, that each row came from.
UPLOADED = StructType([*snapshots.REGISTRY_SCHEMA.fields, StructField("source_file", StringType()), StructField("line_no", LongType())])
COMPARED = ["id", *[f for f in REGISTRY_FIELDS if f != "cpf"]]


def import_in_force(times: DataFrame, imported: DataFrame) -> DataFrame:
    """``landed_at`` with ``base``: the last import (``file_name``, ``uploaded_at``) up to then, '' before the first.

    Times are ordered within their day; across days only each day's last import
    is carried on, so no task orders more than a day's files or the calendar.
    """
    day = F.to_date("at").alias("day")
    events = times.select(F.col("landed_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("file_name")).distinct().union(
        imported.select("uploaded_at", F.lit(0), "file_name")).select("*", day)
    so_far = Window.partitionBy("day").orderBy("at", "kind", "file_name").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("day").agg(F.max(F.when(F.col("kind") == 0, F.struct("at", "file_name"))).alias("last")).select(
        "day", F.last("last.file_name", ignorenulls=True).over(earlier).alias("carried"))
    placed = events.withColumn("same_day", F.last("file_name", ignorenulls=True).over(so_far)).where("kind = 1")
    return placed.join(days, "day").select(F.col("at").alias("landed_at"), F.coalesce("same_day", "carried", F.lit("")).alias("base"))


def apply_uploads(spark: SparkSession, requests: DataFrame, files: DataFrame, root: str) -> int:
    """Apply the files that no earlier run has applied to the registry saved under ``root``; returns its version.

    ``requests`` are CSV lines (``source_file``, ``line_no``, ``landed_at`` and
    the request fields), ``files`` JSON imports (``file_name``, ``uploaded_at``,
    ``body``). A request is stored if it passes the entry form's rules and no
    row of that moment, nor an earlier request, has its CPF. A file that doesn't
    import changes nothing. The version is written in one job and holds the
    names of the files it applied, the refused requests (part ``refused``) and
    the failed files (part ``failed``). A run that dies leaves the version
    before, and the next run starts over from there. Without new files no
    version is written.
    """
    applied = snapshots.load_part(spark, root, "applied", "file_kind string, name string")

    def new(df: DataFrame, kind: str, column: str) -> DataFrame:
        return df.join(applied.where(F.col("file_kind") == kind).select(F.col("name").alias(column)), column, "left_anti")

    judged = materialize(I.judged_elements(new(files, "import", "file_name")), "judged_elements")
    checked = materialize(checked_requests(new(requests, "requests", "source_file")), "checked_requests")
    names = checked.select(F.lit("requests").alias("file_kind"), F.col("source_file").alias("name")).union(
        judged.select(F.lit("import"), "file_name")).distinct()
    last = max(snapshots.complete_versions(spark, root), default=0)
    if names.isEmpty():
        return last

    saved = snapshots.load_snapshot(spark, root, UPLOADED)
    imported = judged.where("error IS NULL").select("file_name", "uploaded_at").distinct()
    rows = materialize(I.kept_rows(judged), "import_rows")
    placed = checked.join(import_in_force(checked.select("landed_at"), imported), "landed_at")
    held = rows.select(F.col("file_name").alias("base"), "cpf").union(saved.select(F.lit(""), "cpf")).distinct()
    passing = placed.where("reason IS NULL").select("base", *ARRIVAL, *stored_fields("_l_"))
    others = [c for c in REGISTRY_FIELDS if c != "cpf"]
    firsts = passing.groupBy("base", "cpf").agg(F.min(F.struct(*ARRIVAL, *others)).alias("first")).select("base", "cpf", "first.*")
    accepted = materialize(firsts.join(held, ["base", "cpf"], "left_anti"), "accepted_requests")
    refused = checked.join(accepted.select(*KEY), KEY, "left_anti").select(*KEY, F.coalesce("reason", F.lit("duplicate_cpf")).alias("reason"))

    latest = I.latest_file(judged)
    table = saved if latest is None else rows.where(F.col("file_name") == latest).select(
        F.col("row_index").alias("pos"), "id", *REGISTRY_FIELDS, F.col("file_name").alias("source_file"), F.lit(None).cast("long").alias("line_no"))
    top, base_id = table.agg(F.min("pos")).first()[0] or 0, next_id_value(table)
    added = dense_index(accepted.where(F.col("base") == (latest or "")), ARRIVAL, "_k").select(
        (F.lit(top) - 1 - F.col("_k")).alias("pos"), (F.lit(base_id) + F.col("_k")).alias("id"), *REGISTRY_FIELDS, *KEY)
    parts = {"applied": names, "refused": refused, "failed": I.failures(judged).select("file_name", "error")}
    if latest is None and last:
        snapshots.save_changes(saved, TableChanges(added, saved.select("pos").limit(0), added), root, last + 1, **parts)
    else:
        snapshots.save_snapshot(table.unionByName(added), root, last + 1, **parts)
    return last + 1


def uploaded_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry saved under ``root`` in display order, with the file and line each row came from."""
    return dense_index(snapshots.load_snapshot(spark, root, UPLOADED), ["pos"]).select(
        "row_index", "id", *REGISTRY_FIELDS, *KEY)


def compare_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per CPF on either side: 'added', 'removed', 'changed' or 'unchanged', and the names of the fields that differ.

    CPFs are unique in ``incoming``. Of several ``stored`` rows with one CPF
    (``stored_rows`` counts them) the top one is compared.
    """
    tops = first_per_key(stored, "cpf", ["pos"], COMPARED, copies="stored_rows").withColumnRenamed("pos", "_pos")
    new = incoming.select("cpf", F.struct(*COMPARED).alias("new"))
    both = tops.select("cpf", F.struct(*COMPARED).alias("old"), "stored_rows").join(new, "cpf", "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull())
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
               .when(F.size(differing) > 0, "changed").otherwise("unchanged"))
    return both.select("cpf", change.alias("change"),
                       F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
                       F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"))
