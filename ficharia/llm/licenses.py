"""Licence notices in texts: exact phrases, and templates found by their own rarest words at matching positions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ficharia.session import read_table

#: Phrases that give their label wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Wording of well-known licence notices: label, key phrase that must occur, text.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("mit", "mit license", "Released under the MIT License"),
    ("apache-2", "apache license version 2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl-3", "gnu general public license version 3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3", "gnu general public license", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("gpl-2", "gnu general public license version 2", "Licensed under the GNU General Public License, version 2"),
    ("lgpl", "gnu lesser general public license", "Licensed under the GNU Lesser General Public License"),
    ("agpl-3", "gnu affero general public license", "Licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "cc0", "Dedicated to the public domain under CC0 1.0"),
    ("all-rights-reserved", "all rights reserved", "All rights reserved"),
]
#: Share of a template's weight that must match.
MIN_MATCH = 0.6

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every start of the phrase among the words, overlapping ones too."""
    out, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                out.append(at)
    except ValueError:
        return out


class TemplateIndex:
    """Positional postings of each template's anchors, its rarest words by inverse document frequency in the corpus.

    A template's anchors weigh more than a match may leave out, so every match holds one of them, whatever else the text holds.
    """

    def __init__(self, templates: list[tuple[str, str, str]], idf: dict[bytes, float]) -> None:
        self.idf = idf
        self.templates = [(label, words_of(key.encode()), words_of(text.encode())) for label, key, text in templates]
        self.keys = [frozenset(key) for _, key, _ in self.templates]
        self.weight = [sum(idf[w] for w in words) for _, _, words in self.templates]
        self.anchors: list[dict[bytes, list[int]]] = []
        for (_, _, words), weight in zip(self.templates, self.weight):
            anchors: dict[bytes, list[int]] = {}
            held = 0.0
            for at in sorted(range(len(words)), key=lambda i: (-idf[words[i]], words[i], i)):
                if held > (1 - MIN_MATCH) * weight + 1e-9:
                    break
                anchors.setdefault(words[at], []).append(at)
                held += idf[words[at]]
            self.anchors.append(anchors)

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Best share of a template's weight that stands in the text at the same relative positions, by label."""
        distinct = set(words)
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for i, key in enumerate(self.keys):
            if key <= distinct:
                for word, at in self.anchors[i].items():
                    postings.setdefault(word, []).extend((i, place) for place in at)
        if not postings:
            return {}
        found = {(template, at - place) for at, word in enumerate(words) if word in postings for template, place in postings[word]}
        out: dict[str, float] = {}
        for template, start in found:
            label, key, text = self.templates[template]
            part = words[max(start, 0):start + len(text)]
            shift = max(-start, 0)
            share = sum(self.idf[a] for a, b in zip(part, text[shift:]) if a == b) / self.weight[template]
            if share >= MIN_MATCH and share > out.get(label, 0) and places(words[max(start - 3, 0):start + len(text) + 3], key):
                out[label] = min(share, 1.0)
        return out


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels`` and ``score`` to every row.

    ``n_base`` counts the places of PHRASES, ``first_word`` and ``last_word`` are
    the smallest and largest start among them, in words from 0 (else null).
    ``labels`` (arrays, distinct and sorted) adds what the templates find:
    notices whose weight stands in the text to MIN_MATCH at least, with their
    key phrase. ``score`` is the best share matched, 1 for a phrase and 0
    without any. Null texts count as empty. Columns with these names are replaced.
    """
    new = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    docs = docs.drop(*new)
    vocabulary = sorted({w for _, _, text in TEMPLATES for w in words_of(text.encode())})

    def present(batches):
        counts, known = Counter(), frozenset(vocabulary)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(known.intersection(words_of(text)))
                counts[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    frequency = {bytes(r[0]): r[1] for r in docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        present, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()}  # one row a template word
    texts = frequency.get(b"", 0)
    idf = {w: float(np.log((texts + 2) / (frequency.get(w, 0) + 1))) for w in vocabulary}
    phrases = [(words_of(p.encode()), label) for p, label in PHRASES.items()]
    index = TemplateIndex(TEMPLATES, idf)

    def scan(batch: pa.Array) -> pa.Array:
        out = []
        for text in batch.to_pylist():
            words = words_of(text)
            base = [(at, label) for phrase, label in phrases for at in places(words, phrase)]
            own = {label for _, label in base}
            matched = index.match(words)
            starts = [at for at, _ in base]
            out.append({"n_words": len(words), "n_base": len(base), "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None), "base_labels": sorted(own), "labels": sorted(own | matched.keys()),
                        "score": 1.0 if own else max(matched.values(), default=0.0)})
        return pa.array(out, pa.struct([(n, pa.int64()) for n in new[:4]] + [(n, pa.list_(pa.string())) for n in new[4:6]] + [("score", pa.float64())]))

    found = arrow_udf(scan, "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
                            "labels array<string>, score double")
    return docs.withColumn("_found", found(F.col("text").cast("binary"))).select(*docs.columns, "_found.*")


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    found = scan_licenses(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
