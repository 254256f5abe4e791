"""Corpus operators against brute-force versions on small invented rows, odd ones included."""

from __future__ import annotations

import collections
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ficharia.llm.benchmark_overlap import benchmark_overlap, words
from ficharia.llm.common import connected_components
from ficharia.llm.licenses import TEMPLATES, scan_licenses
from ficharia.llm.near_duplicates import near_duplicates
from ficharia.llm.near_vectors import near_vectors
from ficharia.llm.quality import kth_largest, sample_by_quality
from ficharia.llm.suffix_model import score_texts
from ficharia.llm.toxicity import block_max_index, nearest, toxicity
from ficharia.llm.training_shards import pack_sequences, permuted, read_from, write_shards
from ficharia.llm.url_filter import judge_urls, train_url_model
from ficharia.llm.word_pieces import Encoder, Vocabulary, decode, encode_texts, text_slices, vocabulary_path
from ficharia.session import materialize, run_dir

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 5)) for _ in range(400)]


def text(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


BASE = text(80)
PASSAGE = text(14)
#: Made up for the tests: near copies, repeats, nulls, empty, one very long text, and a column that operators use as well.
DOCS = ([(i, text(60)) for i in range(30)] + [(100 + i, BASE + " " + text(i)) for i in range(6)]
        + [(200, "One two THREE"), (201, "one  two\nthree"), (202, ""), (203, None), (204, " \t "), (0, None), (5, "repeated"), (5, "repeated"),
           (None, "no id"), (300, text(30_000)), (301, text(20) + " " + PASSAGE.upper() + ". " + text(5))])


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash", 1) for row in DOCS], "doc_id long, text string, score string, blocks int")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(vocabulary_path())


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 400)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 400)}


def test_near_duplicates_equal_brute_force(spark, docs, monkeypatch):
    # Tiny blocks, so that the group of near copies is compared in several parts.
    monkeypatch.setattr("ficharia.llm.near_duplicates.BLOCK_ROWS", 2)
    monkeypatch.setattr("ficharia.llm.near_duplicates.SET_BLOCK_ROWS", 2)
    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    rows = [(i, shingles(t)) for i, t in DOCS if i is not None and i not in (0, 5)]
    parent = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect() if r["doc_id"] in parent}
    assert got == {i: (len(s), parent[i], parent[i] == i) for i, s in rows}
    assert near_duplicates(docs).count() == len(DOCS)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    centre = RNG.standard_normal(16)
    rows = [(i, (centre + RNG.standard_normal(16) * 0.1).tolist()) for i in range(40)] + [(100 + i, RNG.standard_normal(16).tolist()) for i in range(40)]
    rows += [(200, rows[50][1]), (201, [x * 7 for x in rows[50][1]])]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [1.0] * 15 + [None]), (304, [1.0, 2.0])]
    m = np.array([v for _, v in rows])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    links = (m @ m.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i, _ in rows] == links.tolist()
    assert {got[i]["component_id"] for i in range(40)} == {0}
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in odd)


def test_benchmark_overlap_marks_shared_words(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, "two three"), (3, None), (4, text(12)), (None, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in benchmark_overlap(docs, items).collect()}
    assert (got[301]["n_hit"], got[301]["item_ids"], got[301]["n_words"]) == (14, ["1"], 39)
    assert (got[200]["n_hit"], got[201]["n_hit"], got[200]["item_ids"]) == (2, 2, ["2"])
    assert all(r["n_hit"] == 0 for i, r in got.items() if i not in (200, 201, 301))
    assert benchmark_overlap(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_an_item_s_last_words_alone_are_no_shared_passage(spark):
    items = [(i, text(15)) for i in range(30)]  # made up, as are the documents that end like them
    endings = [(i, text(12) + " then " + " ".join(t.split()[-9:])) for i, t in items]
    found = benchmark_overlap(spark.createDataFrame(endings, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("n_hit = 0 AND size(item_ids) = 0").count() == 30


def test_encoding_equals_the_tokenizers_library(spark, docs, vocabulary):
    from tokenizers import Tokenizer
    rules = Tokenizer.from_file(vocabulary_path())
    rules.no_truncation(), rules.no_padding()
    odd = ["It's we'LL", "<|endoftext|>x", "aaaaaaa" * 40, "ΣΑΣ é é ²½ 中文字 😀!!", "\x1c\x85 a"] + [t or "" for _, t in DOCS]
    for given, ids in zip(odd, Encoder(vocabulary).encode(odd)):
        want = rules.encode(given, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decode(vocabulary, ids) == rules.decode(want, skip_special_tokens=False)
    assert encode_texts(docs, vocabulary).where("text IS NULL AND n_tokens = 0").count() == 2


def test_shards_hold_every_token_once_and_resume(spark, docs, vocabulary):
    for n in (1, 2, 7, 1000):
        assert sorted(permuted(np.arange(n), n, 5)) == list(range(n))
    encoded = encode_texts(docs, vocabulary)
    sequences = materialize(pack_sequences(encoded, 49407, 64), "test")
    folder = "file://" + run_dir(spark, "test-shards").removeprefix("file:")
    rows = write_shards(sequences, folder, length=64, shard_sequences=10).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert sum(r["n_tokens"] for r in rows) == encoded.selectExpr("sum(n_tokens + 1)").first()[0]
    whole = list(read_from(folder, 0, 64, 10))
    assert len(whole) == len(rows) and (next(read_from(folder, 13, 64, 10)) == whole[13]).all()
    stored = collections.Counter(t for s in whole for t in s.tolist())
    assert stored[49407] >= len(DOCS)


def test_shards_refuse_ids_above_16_bits(spark):
    wide = spark.createDataFrame([(1, bytearray(np.array([5, 70_000], "<u4").tobytes()))], "doc_id long, token_ids binary")
    with pytest.raises(Exception, match="70000 does not fit"):
        pack_sequences(wide, 1, 64).collect()


def test_base_score_equals_counting(spark, docs):
    rows = docs.selectExpr("doc_id", "text", "coalesce(doc_id % 3 = 0, false) AS held_out")
    counts = collections.Counter()
    for i, t in DOCS:
        if i is None or i % 3:
            counts.update([*(t or "").lower().split(), "\n"])
    total, size = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    want = sorted(round(sum(math.log10((counts[w] + 1) / size) for w in [*(t or "").lower().split(), "\n"]), 6) for _, t in DOCS)
    got = score_texts(rows).collect()
    assert sorted(round(r["base_score"], 6) for r in got) == pytest.approx(want)
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in got)


def test_toxicity_learns_and_explains(spark):
    # Invented texts: one word marks the toxic ones.
    rows = [(i, text(30) + (" Zonk! " if i % 4 == 0 else " ") + text(5)) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    held = [r for r in got if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0 and r["doc_id"] < 400) for r in held)
    assert all(r["evidence"] for r in held if r["predicted"])


def test_toxicity_by_words_that_few_examples_hold(spark):
    # Invented texts: each toxic one has four of 60 marking words, so each word stands in about four of those learnt from.
    rare = [f"zonk{i}" for i in range(60)]
    rows = [(i, text(20) + " " + " ".join(RNG.choice(rare, 4) if i % 4 == 0 else [])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    held = toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("held_out").collect()
    toxic = [r["predicted"] for r in held if r["doc_id"] % 4 == 0]
    assert sum(toxic) >= 0.9 * len(toxic)
    assert sum(r["predicted"] for r in held) - sum(toxic) <= 0.05 * len(held)


def test_nearest_vectors_equal_brute_force():
    dense = RNG.random((500, 90)) * (RNG.random((500, 90)) < np.linspace(0.001, 0.7, 90))
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    rows, terms = np.nonzero(dense)
    index = block_max_index(np.searchsorted(rows, np.arange(501)), terms, dense[rows, terms], 90)
    queries = [(np.flatnonzero(query), query[query > 0].astype(np.float32)) for query in dense[:50]]
    for k in (3, 15):
        for query, (found, scores) in zip(dense, nearest(index, queries, k)):
            cosines = dense @ query
            assert scores == pytest.approx(np.sort(cosines)[::-1][:k], abs=1e-6) and scores == pytest.approx(cosines[found], abs=1e-6)


def test_quality_keeps_good_texts_and_draws_a_sample(spark):
    rows = [(i, " ".join("@@##" for _ in range(40)) if i % 5 == 0 else text(40)) for i in range(300)] + [(900, None)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 200)], "doc_id long, quality int")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"] for r in sample_by_quality(table, labels).where("kept").collect()}
    assert {i for i, _ in rows if i % 5 and i < 300} <= kept and not {i for i in kept if i % 5 == 0 and i < 300}
    assert sample_by_quality(table, labels, size=17).where("kept").count() == 17
    values = spark.range(5000).selectExpr("cast(id % 977 AS double) AS value")
    assert kth_largest(values, 100) == sorted((i % 977 for i in range(5000)), reverse=True)[99]


def test_quality_tells_junk_by_its_wording(spark):
    # Invented texts of one form: words of five letters; every fifth text is advertising, told by its words alone.
    adverts = ["offer", "cheap", "deals", "order", "today", "bonus", "click", "prize", "sales", "money"]
    rows = [(i, " ".join(RNG.choice(adverts, 60)) if i % 5 == 0 else text(60)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(400)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in sample_by_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("kept").collect()}
    fresh = range(400, 600)
    assert sum(i in kept for i in fresh if i % 5) >= 0.95 * 160
    assert not [i for i in fresh if i % 5 == 0 and i in kept]


def test_urls_follow_the_longest_rule_then_the_model(spark):
    labelled = spark.createDataFrame([(f"http://{w}-{i}.test/a", int(w == "casino")) for i in range(20) for w in ("casino", "garden")], "url string, blocked int")
    pages = spark.createDataFrame([("https://WWW.Example.com/en/1?x",), ("https://a.example.com/en/",), ("http://b.net/es/x",), ("http://my-casino.org/z",),
                                   ("http://rose-garden.org/#q",), (None,), ("no scheme",)], "url string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, train_url_model(labelled)).collect()}
    assert got["https://WWW.Example.com/en/1?x"] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got["https://a.example.com/en/"][2:] == ("example.com/en/", "block")
    assert got["http://b.net/es/x"][2:] == ("net/es/", "block")
    assert got["http://my-casino.org/z"][2:] == (None, "block") and got["http://rose-garden.org/#q"][1:] == ("/", None, "allow")
    assert got[None][:3] == got["no scheme"][:3] == ("", "", None)


def test_license_phrases_and_templates(spark):
    rows = [(1, "x Released under the MIT License. y under the MIT license"), (2, "a CC BY-NC 4.0"), (3, text(50)), (4, None),
            (5, "This work is licensed under the GNU General Public License, version 3.")]
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 2, 7, ["mit"])
    assert (got[2]["base_labels"], got[2]["n_words"]) == (["cc-by-nc"], 6)
    assert (got[5]["base_labels"], got[5]["labels"]) == ([], ["gpl-3"])
    assert all((got[i]["n_base"], got[i]["first_word"], got[i]["labels"], got[i]["score"]) == (0, None, [], 0.0) for i in (3, 4))


def test_a_long_notice_hides_no_other(spark):
    notices = [(label, notice) for label, _, notice in TEMPLATES]
    rows = [(i, f"{text(20)} {notices[0][1]}. {text(5)} {notice}. {text(20)}") for i, (_, notice) in enumerate(notices)]
    rows.append((99, " ".join(f"{notice}. {text(9)}" for _, notice in notices)))
    got = {r["doc_id"]: set(r["labels"]) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all({"mit", label} <= got[i] for i, (label, _) in enumerate(notices))
    assert got[99] == {label for label, _ in notices}


def test_benchmark_words_lower_only_ascii_letters(spark):
    # Made-up texts, in ASCII alone and not.
    texts = ["Don't PANIC, 42\n", "", None, " - ", "A\x00B\x7f", "AÇÚCAR e Pão Z9", "İSTANBUL É-1"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r["words"] for r in rows.select("i", words(F.col("text")).alias("words")).orderBy("i").collect()]
    assert got == [["don", "t", "panic", "42"], [], [], [], ["a", "b"], ["aÇÚcar", "e", "pão", "z9"], ["İstanbul", "É", "1"]]


def test_encoder_holds_only_words_that_come_again(vocabulary):
    encoder = Encoder(vocabulary)
    first = encoder.encode(["again once", "again twice, twice,"])
    assert set(encoder.known) == {"again", "twice,"}
    assert encoder.encode(["again once", "again twice, twice,"]) == first


def test_long_texts_are_split_into_words_a_few_at_a_time():
    batch = pa.record_batch({"text": pa.array(["ab" * 4, None, "c" * 30, "", "d" * 3, "é" * 2])})
    slices = list(text_slices(batch, 10))
    assert pa.Table.from_batches(slices).column("text").to_pylist() == batch.column("text").to_pylist()
    assert [s.num_rows for s in slices] == [2, 2, 2]
    assert not list(text_slices(batch.slice(0, 0)))


def test_url_model_serves_sessions_that_observe_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    labelled = spark.createDataFrame([("http://a.org/x", 1), ("http://b.org/y", 0)], "url string, blocked int")  # made up
    assert judge_urls(labelled.select("url"), train_url_model(labelled), []).collect()[0]["verdict"] == "block"
