"""Benchmark passages inside documents, found by winnowed fingerprints and extended to exact word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.session import materialize, read_table

#: Consecutive words that count as a leak; shorter items leak as a whole.
WINDOW_WORDS = 10
#: Words per hashed k-gram. One of every WINDOW_WORDS - KGRAM_WORDS + 1 neighbouring k-grams is kept.
KGRAM_WORDS = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters (lower-cased) and non-ASCII characters; null gives no words."""
    text = F.coalesce(text, F.lit(""))
    # ``translate`` looks up every character; in a text of ASCII alone ``lower`` does the same at once.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def with_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """As ``withColumn``, but ``value`` is computed once a row.

    Spark would otherwise put the expression in each place that uses the
    column, and so compute whole arrays again for every element.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def slices(items: Column, size: int, make) -> Column:
    """``make`` of every run of ``size`` neighbouring items."""
    count = F.size(items) - size + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: make(F.slice(items, i, size)))).otherwise(
        F.array().cast("array<bigint>"))


def fingerprints(rows: DataFrame, span: int) -> DataFrame:
    """Winnowed k-grams (``at`` from 0, ``print``) of the array column ``words``.

    The smallest hash of each run of neighbouring k-grams is kept, all of equal
    ones. Any ``span`` consecutive words hold a full run, so two texts that
    share them keep the same k-gram inside them.
    """
    k = min(KGRAM_WORDS, span)
    run = span - k + 1
    rows = with_column(rows, "grams", slices(F.col("words"), k, F.xxhash64)).drop("words")
    if run == 1:
        return rows.select("*", F.posexplode("grams").alias("at", "print")).drop("grams")
    rows = with_column(rows, "least", slices(F.col("grams"), run, F.array_min))
    marked = F.transform("grams", lambda g, i: F.when(
        F.array_max(F.slice("least", F.greatest(i - run + 2, F.lit(1)), F.least(i + 1, F.lit(run)))) == g,
        F.struct(i.alias("at"), g.alias("print"))))
    kept = F.when(F.size("least") > 0, F.filter(marked, lambda m: m.isNotNull()))
    return rows.withColumn("kept", kept).drop("grams", "least").select("*", F.inline("kept")).drop("kept")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds to every row of ``docs`` what it shares with the texts of ``benchmark`` (``item_id``, ``text``).

    ``n_words``; ``n_hit``, the words inside any occurrence of 10 consecutive
    words of an item (an item with fewer words counts as a whole); ``item_ids``,
    the sorted ids, as text, of the items that occur; ``hit_words``, the spans
    found as [start, end) in words. Null or empty texts have no words and share
    nothing, and neither do empty items. Repeated rows are judged alike. Items
    without id mark words but are not listed. Columns with these names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "n_items", "item_ids", "hit_words")
    key = F.xxhash64("text", F.length("text"))
    items = materialize(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
                        .where(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("ids"))
                        .withColumn("span", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
                        .withColumn("item", F.xxhash64("words")), "benchmark-overlap")
    spans = [r[0] for r in items.select("span").distinct().orderBy("span").collect()]  # at most WINDOW_WORDS values
    texts = with_column(docs.select(key.alias("doc"), "text"), "words", words(F.col("text"))).drop("text")
    found = None
    for span in spans:
        own = fingerprints(items.where(F.col("span") == span).select("item", "words"), span).withColumnRenamed("at", "item_at")
        hits = fingerprints(texts, span).join(own, "print").select(
            "doc", "item", "at", "item_at", F.lit(span).alias("span"), F.lit(span - min(KGRAM_WORDS, span)).alias("reach"))
        found = hits if found is None else found.union(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "doc long, item long, at int, item_at int, span int, reach int")
    found = materialize(found.distinct(), "benchmark-overlap")
    # Back to the words of both sides: every window around a shared k-gram is compared word by word.
    named = found.join(items.select("item", F.col("words").alias("item_words"), "ids"), "item")
    leaking = docs.select(key.alias("doc"), "text").join(found.select("doc").distinct(), "doc", "left_semi").dropDuplicates(
        ["doc"])
    leaking = with_column(leaking, "words", words(F.col("text"))).drop("text")
    # A window must lie whole inside the item: slices stop at the end of both texts, so shorter endings would seem equal.
    inside = lambda d: (d <= F.col("at")) & (d <= F.col("item_at")) & (F.col("item_at") - d + F.col("span") <= F.size("item_words"))
    shift = F.filter(F.sequence(F.lit(0), F.col("reach")), lambda d: inside(d) & (
        F.slice("words", F.col("at") - d + 1, F.col("span")) == F.slice("item_words", F.col("item_at") - d + 1, F.col("span"))))
    spans_found = (named.join(leaking, "doc").select("doc", "item", "ids", "span", "at", F.explode(shift).alias("d"))
                   .select("doc", "item", "ids", (F.col("at") - F.col("d")).alias("start"), "span"))
    by_item = spans_found.groupBy("doc", "item").agg(F.first("ids").alias("ids"), F.collect_set(
        F.struct("start", (F.col("start") + F.col("span")).alias("end"))).alias("windows"))
    merged = F.aggregate(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("windows")))),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda s, w: F.struct((s["hit"] + F.greatest(w["end"] - F.greatest(w["start"], s["upto"]), F.lit(0))).alias("hit"),
                              F.greatest(w["end"], s["upto"]).alias("upto")))
    per_doc = materialize(by_item.groupBy("doc").agg(
        merged["hit"].cast("long").alias("n_hit"), F.count("*").alias("n_texts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("item_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("hit_words")), "benchmark-overlap")
    # Words are counted before the join, so that callers who don't need the text don't have it shuffled.
    return (docs.withColumn("doc", key).withColumn("n_words", F.size(words(F.col("text"))).cast("long"))
            .join(per_doc.hint("merge"), "doc", "left").drop("doc", "n_texts")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>"))))


def documents_in_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Overlap of the whole ``documents`` table with ``benchmark``."""
    found = benchmark_overlap(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
