"""Alignment of two tokenizers: which tokens of one stand where which tokens of
the other do, and how usual each such pair is in the whole corpus.

A text is encoded by a byte-level vocabulary (A) and a piece vocabulary (B).
Both spell the same bytes, so byte positions relate them: tokens are linked
where their bytes overlap, and where tokens of both end at the same byte, the
text falls into groups.

A first pass finds the distinct linked pairs of ids and in how many documents
each task meets them. The pairs get a minimal perfect hash, so each task's
counts are a plain vector indexed by it, and vectors are added up in a tree,
some at a time. A second pass aligns the documents again and looks the counts
up; the keys under the hash are compared, so no pair takes another's count.

Neither side has tokens that reach over a single space between two words, so
words are encoded and aligned apart, each distinct one once as long as a task
remembers it.

Pairs are worked on ``buckets_at_once`` buckets at a time, which bounds the
tables that tasks hold and that are sent to them. Ordinary corpora fit in one go.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crowdsense.llm.packing import read_vocabulary, tokenizer
from crowdsense.llm.pair_hash import PairHash, build
from crowdsense.llm.shared import saved, texts_of

PIECES = "piece_bpe_32k.model"
BUCKET_PAIRS = 1 << 16
BUCKETS_AT_ONCE = 128
FAN_IN = 16  # count vectors that are added up at a time
_HELD = 1 << 20  # pairs that a task counts before it hands them on
_TOGETHER = 1 << 18  # characters of text whose new words are aligned together
_REMEMBERED = 1 << 22  # characters of words that a task remembers, in some 150 MB
# A single space between characters that are no white space themselves.
_BETWEEN_WORDS = re.compile(r"(?<=[!-~À-ɏ]) (?=[!-~À-ɏ])")
_PLAIN = re.compile(r"[!-~À-ɏ](.*[!-~À-ɏ])?", re.DOTALL)  # may stand between two such


@dataclass
class Aligned:
    """Some words' links one after another, as pairs of ids with A in the
    upper half, and for each word how many it has, its tokens of A and of B,
    its groups, and those written out."""

    pairs: np.ndarray
    links: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]


class Tokenizers:
    def __init__(self, vocabulary: bytes, pieces: bytes):
        self._a, self._b = tokenizer(vocabulary), SentencePieceProcessor(model_proto=pieces)
        self._bytes_a = [self._a.decode_single_token_bytes(i) for i in range(self._a.n_vocab)]
        self._bytes_b, self._apart = [], True
        for i in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(i)
            self._apart &= "▁" not in piece.lstrip("▁")
            self._bytes_b.append(bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode())
        self._sizes_a, self._sizes_b = (np.array(list(map(len, spelt))) for spelt in (self._bytes_a, self._bytes_b))
        # Every id as text, once for each sign that can follow it.
        self._ids = max(len(self._bytes_a), len(self._bytes_b))
        self._names = np.array([f"{i}{sign}" for sign in ",|;\n" for i in range(self._ids)], object)

    def align(self, words: list[str], write: bool) -> Aligned | None:
        """Words with a space before each; groups are written if asked for.
        None if either side spells them otherwise."""
        text = " ".join(words)
        spaced = " " + text
        a, b, whole = self._a.encode_ordinary(spaced), self._b.encode(text), spaced.encode()
        if any(b"".join(map(spelt.__getitem__, ids)) != whole for ids, spelt in ((a, self._bytes_a), (b, self._bytes_b))):
            return None
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        in_a, in_b = np.zeros((2, len(whole) + 1), bool)
        in_a[ends_a] = in_b[ends_b] = True
        # Of every stretch between two ends, the token of each side that it is in.
        until_a, until_b, until = np.cumsum(in_a), np.cumsum(in_b), np.cumsum(in_a | in_b)
        cuts = np.flatnonzero(in_a | in_b)
        pairs = (a[until_a[cuts] - in_a[cuts]] << 32) | b[until_b[cuts] - in_b[cuts]]
        both = np.cumsum(in_a & in_b)
        ends = np.r_[0, np.cumsum([1 + len(word.encode()) for word in words])]
        links, n_a, n_b, n_groups = (np.diff(until_[ends]) for until_ in (until, until_a, until_b, both))
        groups = [""] * len(words)
        if write:
            # A group's tokens of A come first, and a word's end with its last of B.
            before = both - (in_a & in_b)
            place = np.r_[2 * before[ends_a], 2 * before[ends_b] + 1]
            order = np.argsort(place, kind="stable")
            place, sign = place[order], np.zeros(len(order), np.int64)
            last = np.flatnonzero(place[1:] != place[:-1])
            sign[last] = 1 + place[last] % 2
            sign[np.cumsum(n_a + n_b) - 1] = 3
            groups = "".join(self._names[np.r_[a, b][order] + sign * self._ids].tolist()).split("\n")[:-1]
        return Aligned(pairs, links, n_a, n_b, n_groups, groups)

    def words(self, text: str | None) -> list[str]:
        """Parts of a text that, each after a space, are encoded as in it."""
        return (_BETWEEN_WORDS.split(text) if self._apart else [text]) if text else []


@lru_cache(maxsize=1)
def _tokenizers(vocabulary: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(vocabulary, pieces)


class Remembered:
    """What ``compute`` makes of every aligned word, None for words that can't
    be aligned. Words met before are taken from memory."""

    def __init__(self, tokens: Tokenizers, compute: Callable[[Aligned], Iterable], write: bool):
        self._tokens, self._compute, self._write = tokens, compute, write
        self._known: dict[str, object] = {}
        self._size = 0

    def __call__(self, texts: list[list[str]]) -> dict[str, object]:
        words = set().union(*texts)
        if self._size > _REMEMBERED:
            self._known, self._size = {}, 0
        new = [word for word in words if word not in self._known]
        self._size += sum(map(len, new))
        together = [word for word in new if _PLAIN.fullmatch(word)]
        found = self._tokens.align(together, self._write) if together else None
        if found:
            self._known.update(zip(together, self._compute(found), strict=True))
        for word in new:
            if word not in self._known:
                found = self._tokens.align([word], self._write)
                self._known[word] = next(iter(self._compute(found))) if found else None
        return self._known


def _some_at_a_time(batch: pa.RecordBatch) -> Iterator[tuple[list[str | None], int, int]]:
    """Texts of a batch, and from and to before which row they are."""
    texts, start, size = [], 0, 0
    for at, text in enumerate(batch["text"], 1):
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size > _TOGETHER:
            yield texts, start, at
            texts, start, size = [], at, 0
    if texts:
        yield texts, start, start + len(texts)


def _pairs(texts: DataFrame, files: Broadcast) -> DataFrame:
    """Linked pairs of ids and how many documents of a task hold them; a pair
    comes from several tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs_of(found: Aligned) -> Iterator[list[int]]:
            pairs, ends = found.pairs.tolist(), np.cumsum(found.links).tolist()
            return (pairs[end - n:end] for end, n in zip(ends, found.links.tolist(), strict=True))

        def out() -> Iterator[pa.RecordBatch]:
            yield from pa.table({"pair": pa.array(docs.keys(), pa.int64()), "docs": pa.array(docs.values(), pa.int64())}).to_batches(1 << 16)

        tokens, docs = _tokenizers(*files.value), Counter()
        remembered = Remembered(tokens, pairs_of, write=False)
        for batch in batches:
            for some, _, _ in _some_at_a_time(batch):
                cut = list(map(tokens.words, some))
                known = remembered(cut)
                for words in cut:
                    found = [known[word] for word in set(words)]
                    if None not in found:
                        docs.update(set().union(*found))
                if len(docs) > _HELD:
                    yield from out()
                    docs.clear()
        yield from out()

    return texts.select("text").mapInArrow(run, "pair long, docs long")


def _hashed(pairs: DataFrame) -> DataFrame:
    """The minimal perfect hash of every bucket of distinct ``pairs``."""

    def run(rows: pa.Table) -> pa.Table:
        bits, sizes, keys = build(np.sort(rows["pair"].to_numpy()))
        return pa.table({
            "bucket": pa.array([rows["bucket"][0].as_py()], pa.int64()), "bits": [np.packbits(bits).tobytes()],
            "sizes": pa.array([sizes], pa.list_(pa.int64())), "keys": [keys.tobytes()],
        })

    return pairs.groupBy("bucket").applyInArrow(run, "bucket long, bits binary, sizes array<long>, keys binary")


def _summed(found: DataFrame, hashed: Broadcast) -> DataFrame:
    """For every bucket, in how many documents each of its pairs is, in the
    order of their numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, task = hashed.value, TaskContext.get().partitionId()
        vector = np.zeros(len(pairs.keys), np.int64)
        for batch in batches:
            np.add.at(vector, pairs.numbers(batch["pair"].to_numpy()), batch["docs"].to_numpy())
        for bucket, start, end in pairs.spans:
            if vector[start:end].any():
                yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([task]), pa.array([vector[start:end].tobytes()])], ["bucket", "node", "docs"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in rows["docs"])
        return pa.table({"bucket": rows["bucket"][:1], "node": rows["node"][:1], "docs": [total.tobytes()]})

    schema = "bucket long, node long, docs binary"
    tasks = 1 + (found.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] or 0)
    vectors = found.mapInArrow(count, schema)
    while tasks > 1:
        vectors = vectors.withColumn("node", F.expr(f"node div {FAN_IN}")).groupBy("bucket", "node").applyInArrow(add, schema)
        tasks = -(-tasks // FAN_IN)
    return vectors.select("bucket", "docs")


@dataclass
class Counts:
    pairs: PairHash
    docs: np.ndarray
    best: np.ndarray  # whether no other pair of the same A id is in more documents


def _with_best(pairs: PairHash, docs: np.ndarray) -> Counts:
    best = np.zeros(len(docs), bool)
    for _, start, end in pairs.spans:
        order = start + np.argsort(pairs.keys[start:end])  # an A id's pairs lie in one bucket
        a = pairs.keys[order] >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        highest = np.repeat(np.maximum.reduceat(docs[order], first), np.diff(np.r_[first, len(a)]))
        best[order] = docs[order] == highest
    return Counts(pairs, docs, best)


_COLUMNS = "doc_id long, text string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, aligned string"


def _looked_up(rows: DataFrame, counts: Broadcast, files: Broadcast, last: bool) -> DataFrame:
    """Align ``rows`` (doc_id, text, n_best, count_sum) again and add what
    their links have in ``counts``. Only the last of several such passes
    writes the groups, and none but the last passes texts on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def measure(found: Aligned) -> Iterator[tuple[tuple[int, ...], str]]:
            number = counted.pairs.numbers(found.pairs)
            hit, ends = np.flatnonzero(number >= 0), np.r_[0, np.cumsum(found.links)]
            best, docs = np.zeros((2, len(number) + 1), np.int64)
            best[1:][hit], docs[1:][hit] = counted.best[number[hit]], counted.docs[number[hit]]
            best, docs = (np.diff(np.cumsum(x)[ends]) for x in (best, docs))
            return zip(np.stack([found.n_a, found.n_b, found.n_groups, found.links, best, docs], 1).tolist(), found.groups, strict=True)

        tokens, counted = _tokenizers(*files.value), counts.value
        remembered = Remembered(tokens, measure, write=last)
        for batch in batches:
            for some, start, end in _some_at_a_time(batch):
                cut = list(map(tokens.words, some))
                known, out = remembered(cut), []
                earlier = (batch[c].slice(start, end - start).to_pylist() for c in ("doc_id", "n_best", "count_sum"))
                for text, words, doc, best, total in zip(some, cut, *earlier, strict=True):
                    found, sums, groups = [known[word] for word in words], [0] * 6, ""
                    if found and None not in found:
                        sums = list(map(sum, zip(*(sizes for sizes, _ in found), strict=True)))
                        groups = ";".join(groups for _, groups in found) if last else ""
                    out.append((doc, None if last else text, *sums[:4], sums[4] + best, sums[5] + total, groups))
                yield _batch(out)

    return rows.mapInArrow(run, _COLUMNS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in _COLUMNS.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k == "long" else pa.string()) for c, k in zip(columns, kinds, strict=True)], list(names))


def align_tokenizers(
    docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    bucket_pairs: int = BUCKET_PAIRS, buckets_at_once: int = BUCKETS_AT_ONCE,
) -> DataFrame:
    """One row per document: doc_id, n_a and n_b (tokens of either side),
    n_groups, n_links, n_best (links whose pair is in as many documents as any
    of its A id), count_sum (documents of each link's pair, added up) and
    ``aligned``, the ids of every group as a1,a2|b1;a3|b2,b3.

    ``vocabulary`` and ``pieces`` are the files of A and B, by default from
    the folder TOKENIZER_DIR names. Special tokens' names are ordinary text.
    A null or empty text has no tokens, nor has one that a side can't spell
    back: its numbers are 0 and ``aligned`` is empty. Every row is a document,
    also one without an id or with one that repeats.
    """
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        files = docs.sparkSession.sparkContext.broadcast((read_vocabulary(vocabulary), f.read()))
    texts = texts_of(docs, id_col, text_col)
    found = saved(_pairs(texts, files))
    buckets = -(-found.select("pair").distinct().count() // bucket_pairs) or 1
    found = found.withColumn("bucket", F.shiftright("pair", 32) % buckets)
    rows = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for start in range(0, buckets, buckets_at_once):
        some, last = found.where(F.col("bucket").between(start, start + buckets_at_once - 1)), start + buckets_at_once >= buckets
        parts = _hashed(some.select("bucket", "pair").distinct()).orderBy("bucket").collect()
        pairs = PairHash.joined(buckets, [tuple(p) for p in parts])
        hashed = docs.sparkSession.sparkContext.broadcast(pairs)
        sums = {r.bucket: np.frombuffer(r.docs, np.int64) for r in _summed(some.select("pair", "docs"), hashed).collect()}
        counts = docs.sparkSession.sparkContext.broadcast(_with_best(pairs, np.concatenate([np.zeros(0, np.int64), *(sums[b] for b, _, _ in pairs.spans)])))
        hashed.destroy()
        rows = _looked_up(rows, counts, files, last)
        if not last:
            rows = saved(rows)
            counts.destroy()
    return rows.drop("text")
