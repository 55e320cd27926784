"""Count-min sketch of 64-bit hashes gathered by many tasks.

Each task counts its own hashes and sends, per block of 65,536 cells, which
cells it hit; blocks are added up where they meet, and what is left is one bit
per cell: hit at least twice or not. An estimate is the minimum over the
sketch's rows, so it never falls below the true count: a hash seen twice is
always reported, one seen once only when its cell in every row is shared.

The result has a fixed size, ``depth * 2**log2_cells / 8`` bytes, which is
what makes it safe to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crowdsense.llm.words import mix

BLOCK = 1 << 16
_DENSE = BLOCK // 4  # bytes of two bitmaps: hit once, hit twice or more
_FLUSH = 1 << 21


def size_for(expected: int, least: int = 20, most: int = 29) -> int:
    """log2 of a row's cells: two to four per expected hash, within bounds.
    Past the upper bound more hashes seem repeated; none is missed."""
    return int(np.clip(np.ceil(np.log2(max(expected, 1) * 2)), least, most))


def _cells(hashes: np.ndarray, row: int, log2_cells: int) -> np.ndarray:
    return mix(hashes + np.uint64(row * 0x9E37 + 1)) >> np.uint64(64 - log2_cells)


def _pack(hits: np.ndarray) -> bytes:
    """Cells of one block, each listed once or (hit again) twice."""
    if 2 * len(hits) < _DENSE:
        return hits.tobytes()
    counts = np.bincount(hits, minlength=BLOCK)
    return np.packbits(counts == 1).tobytes() + np.packbits(counts > 1).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    if len(data) < _DENSE:
        return np.bincount(np.frombuffer(data, np.uint16), minlength=BLOCK)
    once, more = np.unpackbits(np.frombuffer(data, np.uint8)).reshape(2, BLOCK).astype(np.int64)
    return once + 2 * more


def _partial(hashes: np.ndarray, log2_cells: int, depth: int) -> pa.RecordBatch:
    blocks, packed = [], []
    for row in range(depth):
        cells = np.sort(_cells(hashes, row, log2_cells))
        third = np.zeros(len(cells), bool)
        third[2:] = cells[2:] == cells[:-2]
        cells = cells[~third]
        block = (cells >> np.uint64(16)).astype(np.int64)
        cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(cells) else []
        low = cells.astype(np.uint16)
        for a, b in zip(cuts, [*cuts[1:], len(cells)], strict=True):
            blocks.append(int(block[a]) + (row << (log2_cells - 16)))
            packed.append(_pack(low[a:b]))
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(packed, pa.binary())], ["block", "hits"])


def hit_cells(
    df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], log2_cells: int, depth: int, times: int = 2
) -> np.ndarray:
    """Sketch every hash that ``hashes_of`` finds in ``df``; returns the bits
    of the cells hit at least ``times`` (1 or 2), one row of bytes per sketch row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                n += len(hashes)
                if n >= _FLUSH:
                    yield _partial(np.concatenate(held), log2_cells, depth)
                    held, n = [], 0
        if n:
            yield _partial(np.concatenate(held), log2_cells, depth)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block, so one block is added up at a time."""
        current, total = None, None

        def done():
            bits = np.packbits(total >= times, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([bits], pa.binary())], ["block", "bits"])

        for batch in batches:
            for block, hits in zip(batch["block"].to_pylist(), batch["hits"], strict=True):
                if block != current:
                    if current is not None:
                        yield done()
                    current, total = block, np.zeros(BLOCK, np.int64)
                total += _unpack(hits.as_py())
        if current is not None:
            yield done()

    merged = (
        df.mapInArrow(count, "block int, hits binary")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(merge, "block int, bits binary")
    )
    found = np.zeros((depth << (log2_cells - 16), BLOCK // 8), np.uint8)
    for row in merged.collect():  # a fixed number of blocks
        found[row.block] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(depth, -1)


def seen(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is estimated to occur as often as the bits say."""
    log2_cells = int(bits.shape[1] * 8).bit_length() - 1
    found = np.ones(len(hashes), bool)
    for row in range(len(bits)):
        cells = _cells(hashes, row, log2_cells)
        found &= (bits[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found
