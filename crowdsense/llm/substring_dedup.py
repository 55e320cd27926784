"""Removal of long word sequences that an earlier document already has.

A window is ``width`` consecutive words of one document. Every word under a
window that also starts in a document with a smaller id is removed; windows
are judged on the input, so the result doesn't depend on any order of work.

Method: a count-min sketch first finds which windows may repeat. Each window
is represented there by its anchor, the least hash among its runs of
``GRAM`` words, which equal windows share and neighbours mostly share too, so
far fewer values are counted than there are windows. A second pass groups
exactly (by a 128-bit hash) only windows whose anchor is estimated repeated.
The sketch never underestimates, so no repeated window is lost.

A window that is very common reaches the exact step once per batch: within a
batch, all but the smallest document are settled on the spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.llm.shared import text_bytes, texts_of
from crowdsense.llm.sketch import hit_cells, seen, size_for
from crowdsense.llm.words import Rolling, WordHash, Words, mix, words_of

WIDTH = 50
GRAM = 32

_HASH = WordHash(1), WordHash(2)
_GRAMS, _WINDOWS = Rolling(3), (Rolling(4), Rolling(5))


def anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window of a slice of documents."""
    at = words.windows(width)
    gram = min(GRAM, width)
    starts = np.arange(max(0, len(words.start) - gram + 1))
    least = _GRAMS.runs(_HASH[0](words), starts, starts + gram)
    span, reach = width - gram + 1, 1
    while reach < span:  # minimum over `reach` runs, doubled until it spans a window
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return at, least[at] if len(at) else np.zeros(0, np.uint64)


def _cover_schema() -> str:
    return "h1 long, h2 long, doc_id long, settled boolean, runs binary"


def _runs(place: np.ndarray, first: np.ndarray, width: int) -> pa.Array:
    """For each row, its windows as (first word, words) pairs in bytes,
    overlapping ones joined. Row i has the places from ``first[i]`` on."""
    new = np.diff(place, prepend=place[0]) > width
    new[first] = True
    new = np.flatnonzero(new)
    last = np.r_[new[1:], len(place)] - 1
    pairs = np.stack([place[new], place[last] - place[new] + width], 1).astype(np.int32)
    offsets = (8 * np.searchsorted(new, np.r_[first, len(place)])).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(pairs.tobytes())])


def _candidates(batch: pa.RecordBatch, bits: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    ids = batch["doc_id"].to_numpy(zero_copy_only=False)
    one, two, doc, place = [], [], [], []
    for words in words_of(batch["text"]):
        at, anchor = anchors(words, width)
        at = at[seen(bits, anchor)]
        if len(at):
            row = np.searchsorted(words.first, at, "right") - 1
            one.append(_WINDOWS[0].runs(_HASH[0](words), at, at + width))
            two.append(_WINDOWS[1].runs(_HASH[1](words), at, at + width))
            doc.append(ids[row + words.first_row])
            place.append(at - words.first[row])
    if not one:
        return
    one, two, doc, place = map(np.concatenate, (one, two, doc, place))
    order = np.lexsort((place, doc, two, one))
    one, two, doc, place = one[order], two[order], doc[order], place[order]
    new_window = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])]
    smallest = doc[new_window][np.cumsum(new_window) - 1]
    # The batch's smallest document of each window goes on, with all its
    # places; in the others the window is a repeat already, so that they need
    # one row per document.
    settled = doc != smallest
    order = np.lexsort((place, np.where(settled, 0, np.cumsum(new_window)), doc, settled))
    one, two, doc, place, settled, group = (x[order] for x in (one, two, doc, place, settled, np.cumsum(new_window)))
    new_row = np.r_[True, (doc[1:] != doc[:-1]) | (settled[1:] != settled[:-1]) | (~settled[1:] & (group[1:] != group[:-1]))]
    first = np.flatnonzero(new_row)
    # Settled rows go by document, or a common window would bring them all to one task.
    one, two, doc, settled = one[first], two[first], doc[first], settled[first]
    of_doc = mix(doc.astype(np.uint64))
    one, two = np.where(settled, of_doc, one), np.where(settled, mix(~of_doc), two)
    columns = [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(doc), pa.array(settled)]
    yield pa.RecordBatch.from_arrays([*columns, _runs(place, first, width)], ["h1", "h2", "doc_id", "settled", "runs"])


def _strip(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut the covered words out of each text of a batch."""
    covers = batch["covers"].to_pylist()
    for words in words_of(batch["text"]):
        counts = np.diff(words.first)
        change = np.zeros(len(words.start) + 1, np.int64)
        for i in range(words.rows):
            if covers[words.first_row + i]:
                runs = np.frombuffer(b"".join(covers[words.first_row + i]), np.int32).reshape(-1, 2) + [words.first[i], 0]
                np.add.at(change, runs[:, 0], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        keep = np.cumsum(change[:-1]) == 0
        lengths = (words.end - words.start + 1)[keep]
        ends = np.cumsum(lengths)
        out = np.full(int(lengths.sum()), 0x20, np.uint8)
        # Byte i of the output comes from the same offset of its word; the byte after a word is a space.
        source = np.arange(len(out)) + np.repeat(words.start[keep] - (ends - lengths), lengths)
        letter = np.ones(len(out), bool)
        letter[ends - 1] = False
        out[letter] = words.data[source[letter]]
        left = np.concatenate([[0], np.cumsum(keep)])[words.first]
        bounds = np.r_[0, ends][left]
        texts = [out[a:max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        ids = batch["doc_id"].slice(words.first_row, words.rows)
        removed = counts - np.diff(left)
        columns = [ids, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the words left after removing repeated windows.

    Returns doc_id, n_words, n_removed and kept_text (kept words joined by one
    space). Words are runs of anything but ASCII white space, unchanged. A
    null or empty text has no words and an empty kept_text. Texts shorter than
    a window stay whole. Rows sharing an id count as one document and are
    returned each; a row without an id neither loses words nor costs others
    theirs.
    """
    texts = texts_of(docs, id_col, text_col)
    known = texts.where(F.col("doc_id").isNotNull())
    # A window's anchor changes about twice per width - GRAM + 2 words of about six bytes.
    expected = text_bytes(known) // (3 * max(1, width - GRAM + 2))
    log2_cells = size_for(expected, most=27)

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in words_of(batch["text"]):
            at, anchor = anchors(words, width)
            row = np.searchsorted(words.first, at, "right")
            if len(at):
                yield anchor[np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]]

    bits = docs.sparkSession.sparkContext.broadcast(hit_cells(known, hashes, log2_cells, depth=2))
    windows = known.mapInArrow(
        lambda batches: (out for batch in batches for out in _candidates(batch, bits.value, width)), _cover_schema()
    )
    earliest = F.min("doc_id").over(Window.partitionBy("h1", "h2"))
    covers = (
        windows.withColumn("earliest", earliest)
        .where(F.col("settled") | (F.col("earliest") < F.col("doc_id")))
        .groupBy("doc_id").agg(F.collect_list("runs").alias("covers"))
    )
    joined = texts.join(covers, "doc_id", "left")
    return joined.mapInArrow(
        lambda batches: (out for batch in batches for out in _strip(batch)),
        "doc_id long, n_words long, n_removed long, kept_text string",
    )
