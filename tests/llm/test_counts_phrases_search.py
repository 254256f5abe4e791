"""Token counts, phrases and ranked search against the tokenizer library and SQL, on the tables and on small invented rows."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from ficharia.llm import collocations, ranked_search, token_counts
from ficharia.session import run_dir
from tests.conftest import rows_of

#: Made up for the tests: repeats, nulls, empty and odd texts, special strings, a very long text and one without spaces.
TEXTS = ["It's a test, it's a test", "It's a test, it's a test", "", None, "<|endoftext|> a<|endoftext|>b", "  two  spaces \n\n x\t.", "Ünï çödé 中文字 😀!! it's",
         "a b c a b c; a b\tc. A B C! a  b c? a b c: a b c\x0ba b c\x0ca b c a b c", "new york city " * 40 + "york city, new york; new york", "x" * 3000,
         "der die das 1999; " * 9000, "!!! ... ---", "\x1c odd\x00control \x1c", "a b"]


def table(spark, texts=TEXTS):
    rows = [(i if i != 5 else None, t, ["en", "de", None][i % 3 if i != 8 else 0], "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, score string, n_tokens int")


@pytest.fixture(scope="module")
def source():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def sql_rows(query: str, **tables):
    db = duckdb.connect()
    for name, df in tables.items():
        db.register(name, df.toPandas())
    return sorted(tuple(r) for r in db.execute(query).fetchall())


def test_token_counts_equal_the_library(spark, source, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_counts, "STRETCH", 50)  # nearly every text is cut
    library = Tokenizer.from_str(source)
    texts = [t or "" for t in TEXTS]
    want = [len(library.encode(t, add_special_tokens=False)) for t in texts]
    assert token_counts.token_counts(texts, source) == want
    cache = run_dir(spark, "test-counts")
    docs = table(spark)
    got = sorted(map(tuple, token_counts.count_tokens(docs, source, cache).collect()), key=str)
    ids = [i if i != 5 else None for i in range(len(TEXTS))]
    rows = [(i, len(t.encode()), n) for i, t, n in zip(ids, texts, want)]
    assert got == sorted(rows + rows[-1:], key=str)
    assert token_counts.count_tokens(docs.limit(0), source, cache).count() == 0


def test_counted_texts_are_not_encoded_again(spark, source, monkeypatch):
    cache, docs = run_dir(spark, "test-counts"), table(spark)
    version = token_counts.tokenizer_version(source)
    first = rows_of(token_counts.count_tokens(docs.where("doc_id > 0"), source, cache).where("doc_id IS NOT NULL"))
    stored = token_counts.stored_counts(spark, cache, version)
    # A stored count is taken as it is: this one is changed by hand to see that.
    known = stored.collect()
    assert len(known) == len({t or "" for i, t in enumerate(TEXTS) if i and i != 5})
    monkeypatch.setattr(token_counts, "SENT_DIGESTS", 0)  # the way for many new texts
    more = docs.union(spark.createDataFrame([(99, "never seen", None, "", 0)], docs.schema))
    again = rows_of(token_counts.count_tokens(more, source, cache).where("doc_id IS NOT NULL"))
    assert [r for r in again if r[0] not in (0, 99)] == first
    folder = spark.read.parquet(f"{cache}/tokenizer={version}")
    assert folder.count() == len(known) + 2 == folder.distinct().count()
    other = source.replace('"dropout":null', '"dropout": null')
    assert other == source or token_counts.tokenizer_version(other) != version


def test_phrases_equal_sql(spark, small, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 40_000)  # many chunks, and long texts are cut
    monkeypatch.setattr(collocations, "MERGED", 100_000)
    for docs in (table(spark), spark.read.parquet(f"{small}/documents.parquet")):
        want = sql_rows(collocations.COLLOCATIONS_SQL, documents=docs.select("text", "lang"))
        assert want and rows_of(collocations.collocations(docs)) == want
    assert collocations.collocations(table(spark).limit(0)).count() == 0


def test_phrases_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    real = collocations.span_hashes
    monkeypatch.setattr(collocations, "span_hashes", lambda *a: real(*a) >> np.uint64(61) << np.uint64(61))  # eight fingerprints in all
    text = b"a b c a\nb c\nd a b\na b c\n"
    marks, counts, places = collocations.chunk_phrases(text, "en", 3)
    ends = [i for i, c in enumerate(text) if c in b" \n"]
    spelled: dict = {}
    for n, p in zip(counts.tolist(), places.tolist()):
        start, more = divmod(p, 3)
        phrase = text[start:ends[sum(e < start for e in ends) + more]]
        spelled[phrase] = spelled.get(phrase, 0) + n
    want: dict = {}
    for piece in text.split(b"\n"):
        words = piece.split()
        for n in (1, 2, 3):
            for i in range(len(words) - n + 1):
                phrase = b" ".join(words[i:i + n])
                want[phrase] = want.get(phrase, 0) + 1
    assert spelled == want and len(set(marks.tolist())) <= 8
    assert collocations.from_planes(collocations.planes(np.arange(0, 10**9, 10**7))).tolist() == list(range(0, 10**9, 10**7))


def test_ranked_search_equals_sql(spark, small, monkeypatch):
    items = spark.createDataFrame([(1, "A test of NEW york"), (2, "a a a b zzz"), (3, None), (4, "zzz"), (5, "das ... 1999!"), (1, "A test of NEW york"), (None, "city")],
                                  "item_id long, text string")
    docs = table(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    # Many texts that are equal to an item's eyes, more than a result holds.
    docs = docs.select("doc_id", "text").union(spark.range(100, 160).selectExpr("id", "concat('york x', id)"))
    want = sql_rows(ranked_search.DOCUMENTS_FOR_ITEMS_SQL, documents=docs, benchmark=items.where("item_id IS NOT NULL").distinct())
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", 400)  # items in two passes
    monkeypatch.setattr(ranked_search, "SCORES", 20)
    got = ranked_search.ranked_search(docs, items).collect()
    assert sorted(tuple(r) for r in got if r["item_id"]) == want and sum(r["item_id"] is None for r in got) == 1
    monkeypatch.undo()
    tables = {t: spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark")}
    assert rows_of(ranked_search.documents_for_items(spark, small)) == sql_rows(ranked_search.DOCUMENTS_FOR_ITEMS_SQL, **tables)
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0 == ranked_search.ranked_search(docs, items.limit(0)).count()
    odd = ranked_search.ranked_search(table(spark), items.where("item_id = 2")).collect()
    assert [r["rank"] for r in odd] == list(range(1, len(odd) + 1)) and {r["doc_id"] for r in odd} >= {13, 7}
