"""Token ids packed into rows of fixed length for training.

Texts become token ids of a public byte-level vocabulary. Documents longer
than a row are split into full rows and a rest, losing nothing. The pieces are
packed best-fit-decreasing: longest first, each into the open row that it
fills best, which a segment tree over free capacities finds. A task packs its
documents in groups of bounded size, so packing never waits for all of them.

A packed row holds its ids, the cumulative lengths of its segments and the
positions, which start again at 0 with every segment. Attention can so be kept
within documents, and ``unpack`` returns every text exactly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary expects text to be cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_TOKENS = 2048
GROUP_TOKENS = 1 << 21


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file, by default from the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class FreeRows:
    """Open rows by free capacity, under a segment tree that tells whether any
    capacity of a range has one."""

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._size)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, free: int, change: int) -> None:
        at = free + self._size
        while at:
            self._tree[at] += change
            at >>= 1

    def put(self, row: int, free: int) -> None:
        if free:
            self._rows[free].append(row)
            self._add(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The open row with the least capacity that holds ``length``."""
        at = length + self._size
        while not self._tree[at]:
            while at & 1:  # a right child, or the root: nothing beyond within its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._size:
            at = 2 * at if self._tree[2 * at] else 2 * at + 1
        free = at - self._size
        self._add(free, -1)
        return self._rows[free].pop(), free


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Best-fit-decreasing: the pieces of each row. No length may exceed
    ``capacity``; pieces of length 0 are left out."""
    free, rows = FreeRows(capacity), []
    for piece in sorted((i for i, n in enumerate(lengths) if n), key=lambda i: (-lengths[i], i)):
        found = free.take(lengths[piece])
        if found is None:
            found = len(rows), capacity
            rows.append([])
        rows[found[0]].append(piece)
        free.put(found[0], found[1] - lengths[piece])
    return rows


def _packed(held: list[tuple[int | None, np.ndarray]], capacity: int, id_type: np.dtype) -> pa.RecordBatch:
    pieces = [(doc, at, ids[at:at + capacity]) for doc, ids in held for at in range(0, len(ids), capacity)]
    out = []
    for row in pack([len(p[2]) for p in pieces], capacity):
        chosen = [pieces[i] for i in row]
        lengths = [len(p[2]) for p in chosen]
        ids = np.concatenate([p[2] for p in chosen])
        positions = np.concatenate([np.arange(n) for n in lengths]).astype(id_type)
        out.append(([p[0] for p in chosen], [p[1] for p in chosen], np.r_[0, np.cumsum(lengths)].tolist(), ids.tobytes(), positions.tobytes()))
    types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    columns = zip(*out, strict=True) if out else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_ids", "offsets", "cu_seqlens", "input_ids", "position_ids"])


def pack_documents(docs: DataFrame, row_tokens: int = ROW_TOKENS, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packed rows: doc_ids and offsets (document of each segment, and the
    token of it with which the segment starts), cu_seqlens (cumulative segment
    lengths, from 0), input_ids and position_ids (little-endian matrices' rows
    of 16-bit, or for larger vocabularies or rows 32-bit, unsigned integers).

    Rows hold at most ``row_tokens`` ids and aren't padded. Null and empty
    texts have no tokens and appear nowhere. A repeated document is packed as
    often as it comes; a row without an id keeps a null in doc_ids.
    """
    content = read_vocabulary(vocabulary)
    id_type = np.dtype("<u2" if max(len(content.splitlines()), row_tokens) <= 1 << 16 else "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, held, total = tokenizer(shared.value).encode_ordinary, [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                held.append((doc.as_py(), np.array(encode(text.as_py() or ""), id_type)))
                total += len(held[-1][1])
                if total >= GROUP_TOKENS:
                    yield _packed(held, row_tokens, id_type)
                    held, total = [], 0
        if total:
            yield _packed(held, row_tokens, id_type)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_ids array<long>, offsets array<long>, cu_seqlens array<int>, input_ids binary, position_ids binary")


def unpack(rows: Sequence, vocabulary: str | None = None) -> dict[int, str]:
    """Texts by document id from all packed rows of those documents (ids of
    16 bits), the inverse of packing for documents that come once."""
    parts: dict[int, list[tuple[int, np.ndarray]]] = {}
    for row in rows:
        ids = np.frombuffer(row["input_ids"], "<u2")
        for doc, at, a, b in zip(row["doc_ids"], row["offsets"], row["cu_seqlens"], row["cu_seqlens"][1:], strict=False):
            parts.setdefault(doc, []).append((at, ids[a:b]))
    decode = tokenizer(read_vocabulary(vocabulary)).decode
    return {doc: decode(np.concatenate([ids for _, ids in sorted(p, key=lambda x: x[0])]).tolist()) for doc, p in parts.items()}
