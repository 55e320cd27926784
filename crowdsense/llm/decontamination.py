"""Finding benchmark passages in training texts, also when words were changed.

Spaced seeds: a fixed mask covers a stretch of words and ignores some of its
places, so a stretch still matches when the changed words fall on ignored
places. Several masks ignore different places, chosen so that wherever words
were changed, an overlap that counts matches one of them. Hashes of the kept
places are joined between benchmark items and documents; around every hit the
two word sequences are then compared place by place, and an overlap counts if
enough words agree.

Documents hold far more stretches than the benchmark, so their hashes are
first looked up in a sketch of the benchmark's hashes, of a fixed size. Only
documents with a hit there go on, once, with their word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsense.llm.shared import map_batches, saved, texts_of
from crowdsense.llm.sketch import hit_cells, seen
from crowdsense.llm.words import WordHash, Words, mix, words_of

# 1: the word must agree; 0: any word. Every overlap with LEAST_EQUAL equal words
# or more, and every item of 8 words or more that overlaps enough, fits one.
MASKS = ("10110111", "10010001111", "10100010111")
SHORTEST = 5  # items of fewer words are too short to tell
LEAST_EQUAL = 10  # words that must agree, or all but a tenth of a shorter item
LOG2_CELLS = 24

_WORD = WordHash(21)


def all_masks(masks: Sequence[str]) -> list[str]:
    """The masks, and unbroken ones for items that are shorter than a mask."""
    return [*masks, *("1" * n for n in range(SHORTEST, min(map(len, masks))))]


def seeds(hashes: np.ndarray, first: np.ndarray, mask: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each stretch under ``mask`` within one document."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(left >= len(mask))
    total = np.full(len(at), number + 1, np.uint64)
    for place in (i for i, used in enumerate(mask) if used == "1"):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + place]
    return at, mix(total)


def best_overlap(a: np.ndarray, b: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Best stretch of ``a`` against ``b`` placed ``shift`` words into it, as
    (start in a, words, equal words). An equal word counts 1, another -2."""
    low, high = max(0, shift), min(len(a), shift + len(b))
    equal = a[low:high] == b[low - shift:high - shift]
    total = np.r_[0, np.cumsum(np.where(equal, 1, -2))]
    gain = total - np.minimum.accumulate(total)
    end = int(np.argmax(gain))
    start = int(np.argmin(total[: end + 1]))
    return low + start, end - start, int(equal[start:end].sum())


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, masks: Sequence[str] = MASKS, least_equal: int = LEAST_EQUAL,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Each document and benchmark item that overlap: doc_id, item_id, start
    (word of the document, from 0), n_words, n_equal, and item_words.

    Words are runs of ASCII letters and digits and characters beyond ASCII,
    whatever their case. An overlap counts if ``least_equal`` words agree, or
    nine tenths of a shorter item. A lower ``least_equal`` than the default
    needs ``masks`` of its own. Null texts, and items below ``SHORTEST``
    words, match nothing. Rows without an id are left out. Of several overlaps
    of a pair the one with most equal words is returned, then the first; rows
    sharing an id count as one document or item.
    """
    texts = texts_of(docs, id_col, text_col).where(F.col("doc_id").isNotNull()).withColumn("text", F.lower("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.lower(F.col(item_text_col).cast("string")).alias("text")).where("item_id is not null")
    every, shortest_mask = all_masks(masks), min(map(len, masks))

    def item_seeds(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes, count = _WORD(words), np.diff(words.first)
        for number, mask in enumerate(every):
            at, found = seeds(hashes, words.first, mask, number)
            if len(mask) < shortest_mask:  # for items of just this length
                keep = count[np.searchsorted(words.first, at, "right") - 1] == len(mask)
                at, found = at[keep], found[keep]
            yield at, found

    def item_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in words_of(batch["text"], "symbols"):
            yield from (found for _, found in item_seeds(words))

    def item_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in words_of(batch["text"], "symbols"):
            hashes = _WORD(words).view(np.int64)
            lists = pa.array([hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)], pa.list_(pa.int64()))
            owner, keys, places = [], [], []
            for at, found in item_seeds(words):
                row = np.searchsorted(words.first, at, "right") - 1
                owner.append(row), keys.append(found), places.append(at - words.first[row])
            owner, keys, places = map(np.concatenate, (owner, keys, places))
            of = pa.array(owner)
            columns = [batch["item_id"].slice(words.first_row, words.rows).take(of), lists.take(of), pa.array(keys.view(np.int64)), pa.array(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "item", "key", "place"])

    bits = docs.sparkSession.sparkContext.broadcast(hit_cells(items, item_hashes, LOG2_CELLS, depth=2, times=1))

    def suspects(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for words in words_of(batch["text"], "symbols"):
            hashes, row, keys, places = _WORD(words), [], [], []
            for number, mask in enumerate(every):
                at, found = seeds(hashes, words.first, mask, number)
                hit = seen(bits.value, found)
                owner = np.searchsorted(words.first, at[hit], "right") - 1
                row.append(owner), keys.append(found[hit]), places.append(at[hit] - words.first[owner])
            row, keys, places = map(np.concatenate, (row, keys, places))
            order = np.argsort(row, kind="stable")
            row, keys, places = row[order], keys[order], places[order]
            for i in np.unique(row):
                a, b = np.searchsorted(row, [i, i + 1])
                columns = [[ids[words.first_row + i]], [hashes[words.first[i]:words.first[i + 1]].view(np.int64)], [keys[a:b].view(np.int64)], [places[a:b].astype(np.int32)]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "doc", "keys", "places"])

    found = saved(map_batches(texts, suspects, "doc_id long, doc array<long>, keys array<long>, places array<int>"))
    known = map_batches(items, item_rows, "item_id long, item array<long>, key long, place int")
    hits = found.select("doc_id", F.explode(F.arrays_zip("keys", "places")).alias("hit")).select("doc_id", F.col("hit.keys").alias("key"), F.col("hit.places").alias("at"))
    shifts = hits.join(known.select("item_id", "key", "place"), "key").select("doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    pairs = shifts.join(found.select("doc_id", "doc"), "doc_id").join(known.select("item_id", "item").distinct(), "item_id")

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc_id, item_id, shift, doc, item in zip(*(batch[c] for c in ("doc_id", "item_id", "shift", "doc", "item")), strict=True):
            a, b = doc.values.to_numpy(zero_copy_only=False), item.values.to_numpy(zero_copy_only=False)
            start, length, equal = best_overlap(a, b, shift.as_py())
            if equal >= min(least_equal, int(np.ceil(0.9 * len(b)))):
                rows.append((doc_id.as_py(), item_id.as_py(), start, length, equal, len(b)))
        names = ["doc_id", "item_id", "start", "n_words", "n_equal", "item_words"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 6)], names)

    overlaps = map_batches(pairs, compare, "doc_id long, item_id long, start long, n_words long, n_equal long, item_words long")
    best = F.max_by(F.struct("start", "n_words", "n_equal", "item_words"), F.struct("n_equal", -F.col("start")))
    return overlaps.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
