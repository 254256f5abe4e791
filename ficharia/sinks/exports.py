"""Registry exports: semicolon CSV and JSON arrays, in display order.

Records are rendered by column expressions. Files are written as ordered,
bounded parts (one folder per part, each a complete file with its own header
or brackets) of at most ``CHUNK_ROWS`` records and, but for a single longer
record, ``PART_BYTES`` of text, so no task or file grows with the registry and
nothing passes through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ficharia.operators.numbering import dense_index
from ficharia.operators.requests import REGISTRY_FIELDS

EXPORT_COLUMNS = ["id", *REGISTRY_FIELDS]
CSV_HEADER = ";".join(EXPORT_COLUMNS)
CHUNK_ROWS = 100_000
PART_BYTES = 64 << 20

# Control characters JSON text must escape; the five with short forms first.
_SHORT_ESCAPES = [("\b", "\\b"), ("\f", "\\f"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]
_OTHER_CONTROLS = [chr(c) for c in range(0x20) if chr(c) not in "\b\f\n\r\t"]


def export_name(stamp: _dt.datetime | None = None, ext: str = "csv") -> str:
    """``cadastros_<yyyy-MM-dd'T'HHmm>`` in UTC plus the extension."""
    t = (stamp or _dt.datetime.now(_dt.timezone.utc)).astimezone(_dt.timezone.utc)
    return f"cadastros_{t.strftime('%Y-%m-%dT%H%M')}.{ext}"


def csv_field(c: Column) -> Column:
    """Quote a field holding '"', ',', ';', CR or LF, doubling inner quotes."""
    v = F.coalesce(c.cast("string"), F.lit(""))
    return F.when(v.rlike('[",;\r\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')),
                                                 F.lit('"'))).otherwise(v)


def csv_lines(reg: DataFrame) -> DataFrame:
    """``row_index`` and the exact CSV record of every row in display order."""
    return dense_index(reg, ["pos"]).select(
        "row_index", F.concat_ws(";", *[csv_field(F.col(c)) for c in EXPORT_COLUMNS]).alias("line"))


def json_string(c: Column) -> Column:
    """A JSON string literal escaping only '"', backslash and characters below U+0020."""
    v = F.replace(F.replace(F.coalesce(c, F.lit("")), F.lit("\\"), F.lit("\\\\")),
                  F.lit('"'), F.lit('\\"'))
    for raw, esc in _SHORT_ESCAPES:
        v = F.replace(v, F.lit(raw), F.lit(esc))
    rare = v
    for ch in _OTHER_CONTROLS:
        rare = F.replace(rare, F.lit(ch), F.lit(f"\\u{ord(ch):04x}"))
    v = F.when(v.rlike("[\\x00-\\x1f]"), rare).otherwise(v)
    return F.concat(F.lit('"'), v, F.lit('"'))


def json_records(reg: DataFrame) -> DataFrame:
    """``row_index`` and the compact JSON object of every row in display order."""
    parts = [F.lit('{"id":'), F.col("id").cast("string")]
    for c in REGISTRY_FIELDS:
        parts += [F.lit(f',"{c}":'), json_string(F.col(c))]
    parts.append(F.lit("}"))
    return dense_index(reg, ["pos"]).select("row_index", F.concat(*parts).alias("record"))


def _write_parts(rows: DataFrame, text_col: str, head: str, sep: str, tail: str, path: str,
                 chunk_rows: int, part_bytes: int) -> None:
    """Cut the rows into chunks by number, and each chunk into parts where its text passes a multiple of half ``part_bytes``.

    A part holds the records that end within one such half, so it is at most
    that long plus the record that began before it.
    """
    chunked = rows.withColumn("chunk", F.floor(F.col("row_index") / F.lit(chunk_rows)))
    upto = F.sum(F.octet_length(text_col) + len(sep)).over(Window.partitionBy("chunk").orderBy("row_index"))
    files = chunked.withColumn("piece", F.floor((upto - 1) / F.lit(part_bytes // 2))).groupBy("chunk", "piece").agg(
        F.sort_array(F.collect_list(F.struct("row_index", text_col))).alias("_r"))
    body = F.array_join(F.transform("_r", lambda r: r[text_col]), sep)
    out = files.select(F.format_string("%06d-%06d", "chunk", "piece").alias("part"),
                       F.concat(F.lit(head), body, F.lit(tail)).alias("value"))
    out.write.mode("overwrite").partitionBy("part").text(path)


def export_csv(reg: DataFrame, folder: str, stamp: _dt.datetime | None = None,
               chunk_rows: int = CHUNK_ROWS, part_bytes: int = PART_BYTES) -> tuple[str, DataFrame]:
    """Write the registry as ordered CSV parts; returns (path, lines)."""
    lines = csv_lines(reg)
    path = f"{folder.rstrip('/')}/{export_name(stamp, 'csv')}"
    _write_parts(lines, "line", CSV_HEADER + "\n", "\n", "", path, chunk_rows, part_bytes)
    return path, lines


def export_json(reg: DataFrame, folder: str, stamp: _dt.datetime | None = None,
                chunk_rows: int = CHUNK_ROWS, part_bytes: int = PART_BYTES) -> tuple[str, DataFrame]:
    """Write the registry as ordered JSON-array parts; returns (path, records)."""
    records = json_records(reg)
    path = f"{folder.rstrip('/')}/{export_name(stamp, 'json')}"
    _write_parts(records, "record", "[\n", ",\n", "\n]", path, chunk_rows, part_bytes)
    return path, records
