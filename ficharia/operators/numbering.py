"""Dense 0-based numbering in a global order without a single-task window.

A window with no partition key moves every row into one task. Instead rows
are bucketed by a prefix of the order key plus a fixed-width range of its last
(numeric, unique within the prefix) column, so no bucket holds more than
``width`` rows. Bucket sizes are counted, a running sum over that small table
gives each bucket's offset, and ``row_number`` inside the bucket completes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 16


def dense_index(df: DataFrame, order_cols: Sequence[str], name: str = "row_index",
                total: str | None = None, width: int = BUCKET_WIDTH,
                per: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ascending ``order_cols``.

    ``order_cols`` must be a unique, non-null key whose last column is
    numeric. ``per`` (leading order columns) numbers each group of them from
    0 on its own. With ``total`` set, the row count (of the group) is added.
    """
    *prefix, last = list(order_cols)
    bucket_cols = [*prefix, "_bucket"]
    # One shuffle by bucket feeds both the bucket sizes and the numbering, so
    # the input is computed once (the exchange is reused) and each bucket,
    # at most ``width`` rows, is numbered inside one task.
    b = df.withColumn("_bucket", F.floor(F.col(last) / F.lit(width))).repartition(*bucket_cols)
    sizes = b.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    groups = list(per)
    running = Window.partitionBy(*groups).orderBy(*bucket_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *bucket_cols,
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        *([F.sum("_n").over(Window.partitionBy(*groups)).alias(total)] if total else []),
    )
    inner = Window.partitionBy(*bucket_cols).orderBy(F.col(last))
    out = (b.join(offsets, bucket_cols)
            .withColumn(name, (F.row_number().over(inner) - 1 + F.col("_offset")).cast("bigint")))
    return out.drop("_bucket", "_offset")
