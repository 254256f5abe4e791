"""Registry search, status filter and form-field extraction.

Search folds the query and the text ``nome_completo nome sobrenome cpf email``
(joined by single spaces, so a match may span fields) and tests for a literal
substring. It is a scan, filter and project with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.functions import text as T
from ficharia.operators.numbering import dense_index

SEARCHED_FIELDS = ["nome_completo", "nome", "sobrenome", "cpf", "email"]
FORM_FIELDS = ["nome", "sobrenome", "cpf", "email", "telefone", "nascimento", "endereco"]


def search_key() -> Column:
    """Folded searchable text of a registry row."""
    return T.fold_text(F.concat_ws(" ", *[T.blank_if_null(c) for c in SEARCHED_FIELDS]))


def matches_text(query: str | None) -> Column:
    """Row predicate: the folded query is a substring of the folded row text."""
    return search_key().contains(T.fold_text(F.lit(query or "")))


def matches_status(status: str | None) -> Column | None:
    """Row predicate: upper-cased status equals the upper-cased choice; None keeps all."""
    if not status:
        return None
    return T.status_label("status") == F.upper(F.lit(status))


def search_text(reg: DataFrame, query: str | None) -> DataFrame:
    """Rows whose folded searchable text contains the folded query."""
    return reg.filter(matches_text(query))


def filter_status(reg: DataFrame, status: str | None) -> DataFrame:
    """Rows whose upper-cased status equals the upper-cased choice; empty keeps all."""
    cond = matches_status(status)
    return reg if cond is None else reg.filter(cond)


def search_registry(reg: DataFrame, query: str | None, status: str | None) -> DataFrame:
    """Rows matching both filters, numbered in display order, listed for the table view."""
    hits = filter_status(search_text(reg, query), status)
    return dense_index(hits, ["pos"]).select(
        "pos", "row_index", "id", "nome_completo", "cpf", "email",
        T.status_label("status").alias("status"))


def count_matches(reg: DataFrame, query: str | None, status: str | None) -> DataFrame:
    """One row: how many rows match both the text and the status."""
    hits = filter_status(search_text(reg, query), status)
    return hits.agg(F.count(F.lit(1)).cast("bigint").alias("matches"))


def extracted_fields() -> list[Column]:
    """The seven form fields as a single-line form shows them."""
    one_line = {c: T.strip_line_breaks(T.blank_if_null(c)) for c in FORM_FIELDS}
    one_line["email"] = T.html_trim(one_line["email"])
    one_line["nascimento"] = T.clean_birth_date(one_line["nascimento"])
    return [one_line[c].alias(c) for c in FORM_FIELDS]


def extract_all(reg: DataFrame) -> DataFrame:
    """Every row's seven form fields with its display ``row_index``."""
    return dense_index(reg, ["pos"]).select("row_index", "id", "pos", *extracted_fields())


def extract_nth(spark: SparkSession, reg: DataFrame, i: int = 9) -> DataFrame:
    """The row at display index ``min(i, n - 1)``; an empty registry gives found=false."""
    if i < 0:
        raise ValueError("index must be >= 0")
    numbered = dense_index(reg, ["pos"], total="_n")
    hit = numbered.filter(F.col("row_index") == F.least(F.lit(i), F.col("_n") - 1))
    hit = hit.select(F.lit(0).alias("_k"), "row_index", "id", *extracted_fields())
    one = spark.range(1).select(F.lit(0).alias("_k"))
    # Both sides hold at most one row.
    out = one.join(hit, "_k", "left")
    return out.select(F.col("row_index").isNotNull().alias("found"), "row_index", "id",
                      *[F.coalesce(c, F.lit("")).alias(c) for c in FORM_FIELDS])


def first_substring_hits(texts: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query, the smallest ``pos`` whose folded text contains it.

    ``texts`` has ``pos`` and ``key`` (folded text); ``queries`` has ``lookup``
    and ``q`` (its fold). An exact equi-join: every text emits its substrings
    of each length that some query has, reduced to the smallest ``pos`` per
    substring (partial aggregation absorbs common substrings), then joined
    to the queries. Work is linear in text length times distinct query lengths.
    A query folding to '' matches every row. Distinct queries can be many more
    than their stored size suggests, so they are joined by sorting and never
    copied to the driver.
    """
    starts = (queries.filter(F.length("q") > 0)
                     .select(F.length("q").alias("len"), F.substring("q", 1, 1).alias("first"))
                     .distinct().collect())
    hits = queries.limit(0).select("lookup", F.lit(None).cast("bigint").alias("pos"))
    if starts:
        lengths = sorted({r["len"] for r in starts})
        # Only substrings whose length and first character some query shares
        # can match, so the rest are dropped before the shuffle.
        allowed = sorted(f"{r['len']}:{r['first']}" for r in starts)
        grams = (texts.select("pos", "key", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("len"))
                      .filter(F.length("key") >= F.col("len"))
                      .select("pos", "key", "len",
                              F.explode(F.sequence(F.lit(1), F.length("key") - F.col("len") + 1)).alias("at"))
                      .filter(F.concat(F.col("len").cast("string"), F.lit(":"),
                                       F.substring("key", F.col("at"), F.lit(1))).isin(allowed))
                      .select("pos", F.substring("key", F.col("at"), F.col("len")).alias("q")))
        best = grams.groupBy("q").agg(F.min("pos").alias("pos"))
        hits = queries.filter(F.length("q") > 0).join(best.hint("merge"), "q").select("lookup", "pos")
    # A query that folds to '' matches every row, so its hit is the top row.
    top = texts.agg(F.min("pos").alias("pos")).filter(F.col("pos").isNotNull()).withColumn("_k", F.lit(0))
    empty = queries.filter(F.length("q") == 0).select("lookup", F.lit(0).alias("_k"))
    return hits.unionByName(empty.join(top, "_k").select("lookup", "pos"))


def extract_by_cpf(reg: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each lookup text, the first registry row its search finds, or found=false."""
    numbered = dense_index(reg, ["pos"])
    texts = numbered.select("pos", search_key().alias("key"))
    queries = lookups.select("lookup", T.fold_text("lookup").alias("q"))
    hits = first_substring_hits(texts, queries)
    rows = numbered.select("pos", "row_index", "id", *extracted_fields())
    out = lookups.select("lookup").join(hits.join(rows.hint("merge"), "pos").hint("merge"), "lookup", "left")
    return out.select("lookup", F.col("row_index").isNotNull().alias("found"), "row_index",
                      *[F.coalesce(c, F.lit("")).alias(c) for c in FORM_FIELDS])
