"""Which sets have enough members that other sets have too.

A sketch that every task gets has a fixed size, and once it is full, all
members seem to recur. Here members meet in parts instead, whose number grows
with the input, so a larger input lets no larger share of the sets through.

Half of all members are looked at, those with an even hash, and four bytes of
each: a set is kept unless more of these are its own than it may have at all.
So none is lost; a few are kept without need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from crowdsense.llm.words import mix

PART = 1 << 22  # members that meet in one part, about
_GATHER = 1 << 21  # members that a task sends at a time
_DEALT = {"part": pa.int32(), "sent": pa.int64(), "ids": pa.binary(), "needed": pa.binary(), "sets": pa.binary(), "members": pa.binary()}
_FOUND = {name: _DEALT[name] for name in ("sent", "ids", "needed", "sets")}

Sets = tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, members, and where each set's begin


def _rows(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), columns.values(), strict=True)], list(columns))


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Rows sorted by ``key``, one list for each of its values."""
    held: list[dict] = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].as_py() for name in batch.schema.names}
            if held and held[0][key] != row[key]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def with_shared_members(df: DataFrame, sets_of: Callable[[pa.RecordBatch], Iterator[Sets]], total: int, percent: int) -> DataFrame:
    """The ids (doc_id) of all sets of which at least ``percent`` % of the
    members occur in another set too, and of some others. ``total`` is about
    how many members there are."""
    parts = total // 2 // PART + 1

    def send(sets: list[Sets], sent: int) -> Iterator[pa.RecordBatch]:
        ids, members = (np.concatenate([s[i] for s in sets]) for i in (0, 1))
        size = np.concatenate([np.diff(s[2]) for s in sets])
        drawn = mix(members)
        even = drawn & np.uint64(1) == 0
        owner, drawn = np.repeat(np.arange(len(ids), dtype=np.uint32), size)[even], drawn[even]
        needed = np.bincount(owner, minlength=len(ids)) - size * (100 - percent) // 100
        yield _rows([(sent % parts, sent, ids.tobytes(), needed.astype(np.int64).tobytes(), b"", b"")], _DEALT)
        part = (drawn >> np.uint64(33)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        part, owner, low = part[order], owner[order], (drawn[order] >> np.uint64(1)).astype(np.uint32)
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
        rows = [(int(part[a]), sent, None, None, owner[a:b].tobytes(), low[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(part)], strict=True)]
        if rows:
            yield _rows(rows, _DEALT)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, sent = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for sets in sets_of(batch):
                held.append(sets)
                n += len(sets[1])
                if n >= _GATHER:
                    yield from send(held, sent)
                    held, n, sent = [], 0, sent + 1
        if held:
            yield from send(held, sent)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches, "part"):
            members = np.concatenate([np.frombuffer(r["members"], np.uint32) for r in rows])
            order = np.argsort(members)
            same = np.diff(members[order]) == 0
            shared = np.zeros(len(members), bool)
            shared[order] = np.r_[same, False][: len(members)] | np.r_[False, same][: len(members)]
            at = 0
            for r in rows:
                sets = np.frombuffer(r["sets"], np.uint32)
                yield _rows([(r["sent"], r["ids"], r["needed"], sets[shared[at: at + len(sets)]].tobytes())], _FOUND)
                at += len(sets)

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches, "sent"):
            ids, needed = next((np.frombuffer(r["ids"], np.int64), np.frombuffer(r["needed"], np.int64)) for r in rows if r["ids"] is not None)
            shared = np.bincount(np.concatenate([np.frombuffer(r["sets"], np.uint32) for r in rows]), minlength=len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[shared >= needed])], ["doc_id"])

    dealt = df.mapInArrow(deal, "part int, sent long, ids binary, needed binary, sets binary, members binary")
    found = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(meet, "sent long, ids binary, needed binary, sets binary")
    return found.repartition("sent").sortWithinPartitions("sent").mapInArrow(enough, "doc_id long")
