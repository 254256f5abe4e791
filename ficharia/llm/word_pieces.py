"""Byte-pair encoding and decoding of whole texts: speculate with longest matches, verify, merge only what fails."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ficharia.session import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Encoded words that a worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 300_000
#: Words that are encoded side by side, and bytes of text that a worker splits into words at a time.
LEARNED_WORDS = 60_000
SPLIT_BYTES = 3 << 20
#: Symbols from which on a merge is applied to the whole word at once.
LONG_WORD = 200
_NEVER = 1 << 40
_END = "Ā"  # stands for the end of a word; bytes are the characters below it
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Text in which the pattern above splits exactly as the vocabulary file's own rules do.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ňŊ-ž]*")
#: Python calls these white space, the vocabulary file's rules don't.
_ODD_SPACE = re.compile(r"[\x1C-\x1F]")
_SPACE = re.compile(r"[\t-\r \x85\xA0  -     　]+")


def _byte_symbols() -> dict[str, str]:
    """The printable character that a vocabulary file writes for each byte, to the character of that byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): chr(b) for b in shown} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and rules of one vocabulary file, with the tables that pair checks need."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        # How texts are normalised and parted, without the tokens: all that workers need of the file itself.
        self.rules = json.dumps(data | {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        names = data["model"]["vocab"] | {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.names = [""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.names[i] = name
        symbols = _byte_symbols()
        plain = lambda name: "".join(symbols[c] for c in name.removesuffix("</w>")) + _END * name.endswith("</w>")
        self.ids = {plain(name): i for name, i in data["model"]["vocab"].items()}
        n = len(self.names)
        self.left, self.right = np.arange(n), np.arange(n)
        self.rank = np.full(n, -1, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            made = names[a + b]
            self.merges[names[a], names[b]] = rank, made
            self.left[made], self.right[made], self.rank[made] = names[a], names[b], rank
        self.pairs = np.sort(np.array([a * n + b for a, b in self.merges]))
        self.pair_rank, self.pair_made = np.array([self.merges[divmod(int(p), n)] for p in self.pairs]).T
        self._spell_out({word: i for word, i in self.ids.items() if self.merge(word) == [i]})
        self.ids = {word: i for word, i in self.ids.items() if len(word.removesuffix(_END)) < 2}  # merging starts from single characters

    def _spell_out(self, greedy: dict[str, int]) -> None:
        """Tree of the tokens' spellings as sorted arrays: (node, next character) leads to a node, a node to its token."""
        steps: dict[int, int] = {}
        token_at = [-1]
        for word, token in greedy.items():
            node = 0
            for c in word:
                step = node * 512 + ord(c)
                if (node := steps.get(step, 0)) == 0:
                    node = steps[step] = len(token_at)
                    token_at.append(-1)
            token_at[node] = token
        self.steps = np.array(sorted(steps))
        self.nodes = np.array([steps[int(s)] for s in self.steps])
        self.token_at = np.array(token_at)

    def merge(self, word: str) -> list[int]:
        """Exact encoding of one word: apply the earliest merge, leftmost first, until none fits."""
        ids, merges, none = self.ids, self.merges, (_NEVER, 0)
        cut = len(word) - 2 if word.endswith(_END) else len(word)
        parts = [ids[c] for c in word[:cut]]
        if cut < len(word):
            parts.append(ids[word[cut:]])
        fits = [merges.get(pair, none) for pair in zip(parts, parts[1:])]
        while fits and (best := min(fits))[0] < _NEVER:
            i = fits.index(best)
            if len(fits) > LONG_WORD:  # all places of a merge at once
                out, i = [], 0
                while i < len(parts):
                    hit = i < len(fits) and fits[i] == best
                    out.append(best[1] if hit else parts[i])
                    i += 1 + hit
                parts = out
                fits = [merges.get(pair, none) for pair in zip(parts, parts[1:])]
                continue
            parts[i:i + 2] = best[1],
            del fits[i]
            if i:
                fits[i - 1] = merges.get((parts[i - 1], parts[i]), none)
            if i < len(fits):
                fits[i] = merges.get((parts[i], parts[i + 1]), none)
        return parts

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, longest first from left to right, and the word of each token."""
        codes = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16).astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        word, at = np.arange(len(words)), np.concatenate([[0], ends[:-1]])
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(word):
            token, size = np.full(len(word), -1), np.zeros(len(word), np.int64)
            open_, node, length = np.arange(len(word)), np.zeros(len(word), np.int64), 0
            while len(open_):
                step = node * 512 + codes[at[open_] + length]
                place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                on = self.steps[place] == step
                open_, node, length = open_[on], self.nodes[place[on]], length + 1
                left = ends[word[open_]] - at[open_] - length
                fits = (self.token_at[node] >= 0) & (left != 1)  # the end mark belongs to the last character
                token[open_[fits]], size[open_[fits]] = self.token_at[node[fits]], length
                open_, node = open_[left > 0], node[left > 0]
            found.append((word, at, token))
            at = at + size
            more = at < ends[word]
            word, at = word[more], at[more]
        word, at, token = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        order = np.argsort(at, kind="stable")
        return token[order], word[order]

    def lookup(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of each pair among the merges, or -1."""
        key = a * len(self.names) + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, at, -1)

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``merge`` for many words side by side: tokens and the word of each."""
        done = [np.array([[t, i] for i, w in enumerate(words) if len(w) > LONG_WORD for t in self.merge(w)], np.int64).reshape(-1, 2)]
        short = [(i, w) for i, w in enumerate(words) if len(w) <= LONG_WORD]
        ids = self.ids
        token = np.array([ids[c] for _, w in short for c in (*w[:-2], w[-2:])], np.int64)
        word = np.repeat([i for i, _ in short], [len(w) - 1 for _, w in short]).astype(np.int64)
        while len(token):
            place = np.append(self.lookup(token[:-1], token[1:]), -1)
            place[np.flatnonzero(word[1:] != word[:-1])] = -1
            rank = np.where(place >= 0, self.pair_rank[place], _NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            rest = best < _NEVER
            done.append(np.stack([token[~rest], word[~rest]], 1))
            hits = np.flatnonzero((rank == best) & rest)
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])] if len(hits) else hits
            token[hits] = self.pair_made[place[hits]]
            rest[hits + 1] = False
            token, word = token[rest], word[rest]
        token, word = np.concatenate(done).T
        order = np.argsort(word, kind="stable")
        return token[order], word[order]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbouring tokens: would no merge have crossed the border between them?

        Walks both tokens back through their merges, latest first. At each
        point the two parts at the border must not have had a merge that came
        before the next merge of either part.
        """
        x, y = a.copy(), b.copy()
        next_x, next_y = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            u, v = x[open_], y[open_]
            place = self.lookup(u, v)
            rank = np.where(place >= 0, self.pair_rank[place], _NEVER)
            crossed = (rank < next_x[open_]) & (rank <= next_y[open_]) & (rank < _NEVER)
            good[open_[crossed]] = False
            open_ = open_[~crossed & ((self.rank[u] >= 0) | (self.rank[v] >= 0))]
            u, v = x[open_], y[open_]
            undo_x = self.rank[u] > self.rank[v]
            at_x, at_y = open_[undo_x], open_[~undo_x]
            next_x[at_x], x[at_x] = self.rank[x[at_x]], self.right[x[at_x]]
            next_y[at_y], y[at_y] = self.rank[y[at_y]], self.left[y[at_y]]
        return good

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word: proposals whose neighbours are all compatible stand, the rest is merged exactly."""
        token, word = self.propose(words)
        order = np.argsort(word, kind="stable")
        token, word = token[order], word[order]
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(token[inside] * len(self.names) + token[inside + 1], return_inverse=True)
        good = self.compatible(*np.divmod(pairs, len(self.names)))
        failed = np.unique(word[inside[~good[which]]])
        stands = np.ones(len(words), bool)
        stands[failed] = False
        merged, owner = self.merge_all([words[i] for i in failed])
        token = np.concatenate([token[stands[word]], merged])
        word = np.concatenate([word[stands[word]], failed[owner]])
        order = np.argsort(word, kind="stable")
        ids = token[order].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Encoder:
    """Encodes texts with a vocabulary, remembering the token ids of stretches between white space that were met repeatedly."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        from tokenizers import Tokenizer

        self.vocabulary, self.known = vocabulary, {}
        self.rules = Tokenizer.from_str(vocabulary.rules)
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.symbols = _byte_symbols()

    def words(self, stretch: str) -> list[str]:
        """Normalised words of a stretch without white space, as byte characters with the end mark."""
        found = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(stretch))
        return ["".join(self.symbols[c] for c in w) + _END for w, _ in found]

    def stretches(self, text: str) -> list[str]:
        return [s for s in _SPACE.split(text) if s] if _ODD_SPACE.search(text) else text.split()

    def learn(self, stretches: list[str]) -> dict[str, bytes]:
        """Token ids of distinct stretches, worked out all at once."""
        plain, other = [], []
        for stretch in stretches:
            (plain if _PLAIN.fullmatch(stretch) else other).append(stretch)
        # Plain stretches are normalised in one go; their words are lower-case, so none ends with the end mark.
        normal = unicodedata.normalize("NFC", "\n".join(plain)).lower().split("\n") if plain else []
        words = [*map(_PIECES.findall, normal), *map(self.words, other)]
        distinct = dict.fromkeys(chain.from_iterable(words))
        # A word that stood alone before is known; one with the end mark is in byte characters and can't be looked up.
        tokens = {w: self.known[w] for w in filter(self.known.__contains__, distinct) if not w.endswith(_END)}
        fresh = list(filterfalse(tokens.__contains__, distinct))
        tokens.update(zip(fresh, self.vocabulary.encode_words(
            [w if w.endswith(_END) else (w if w.isascii() else w.encode().decode("latin-1")) + _END for w in fresh])))
        return {s: tokens[ws[0]] if len(ws) == 1 else b"".join(map(tokens.__getitem__, ws)) for s, ws in zip(chain(plain, other), words)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        split, out = [], []
        for text in texts:
            parts = self.special.split(text or "") if self.special and "<" in (text or "") else [text or ""]
            split.append([[p] if i % 2 else self.stretches(p) for i, p in enumerate(parts)])
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        marks = {name: np.array([i], "<u4").tobytes() for name, i in self.vocabulary.special.items()}
        new = Counter(filterfalse(self.known.__contains__, chain.from_iterable(part for parts in split for part in parts[::2])))
        stretches, once = list(new), [s for s, n in new.items() if n == 1]
        for start in range(0, len(stretches), LEARNED_WORDS):
            self.known.update(self.learn(stretches[start:start + LEARNED_WORDS]))
        for parts in split:
            out.append(b"".join(b"".join(map((marks if i % 2 else self.known).__getitem__, p)) for i, p in enumerate(parts)))
        for stretch in once:  # most of these never come again
            del self.known[stretch]
        return out


def decode(vocabulary: Vocabulary, ids: bytes) -> str:
    """Text of token ids; the vocabulary has no decoding rules, so token names stand separated by spaces."""
    return " ".join(map(vocabulary.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def text_slices(batch: pa.RecordBatch, size: int = SPLIT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about ``size`` bytes of ``text``, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False) -> DataFrame:
    """Adds to every row of ``docs`` the columns ``token_ids`` (binary, little-endian unsigned 32-bit) and ``n_tokens``.

    ``decoded`` holds the text that the ids decode to, if asked for. Null texts
    count as empty and give no tokens. Columns of ``docs`` with these names are
    replaced; rows are neither dropped nor merged.
    """
    docs = docs.drop("token_ids", "n_tokens", "decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields) + ", token_ids binary, n_tokens long"

    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode(batches):
        held = shared.value
        if "encoder" not in held:  # one per worker, so that later tasks know the words that earlier ones met
            held["encoder"] = Encoder(held["vocabulary"])
        encoder = held["encoder"]
        for whole in batches:
            for batch in text_slices(whole):
                ids = encoder.encode(batch.column("text").to_pylist())
                out = batch.append_column("token_ids", pa.array(ids, pa.binary())).append_column(
                    "n_tokens", pa.array([len(i) // 4 for i in ids], pa.int64()))
                yield out.append_column("decoded", pa.array([decode(encoder.vocabulary, i) for i in ids])) if with_decoded else out

    return docs.mapInArrow(encode, schema + ", decoded string" * with_decoded)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text for the whole ``documents`` table."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return encode_texts(docs, Vocabulary(vocabulary_path()), with_decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
