"""Chat transcripts of unknown layout as turns with roles.

A transcript is text in which speakers take turns. Some turns open with a
speaker marker ("User:", "### Bot:"), in changing spellings, and some with
none. A hidden Markov model over the lines recovers who speaks: a state is a
role that begins or goes on, a line's marker and shape are what is observed,
and the Viterbi path gives the most likely roles of all lines together. Its
probabilities are counted on labelled transcripts. Turns are then rendered in
one fixed layout.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = re.compile(r"^[\s#*\[<(]*([A-Za-z]{1,20})[\s*\])]*[:>][\s*]*")
MOST_MARKERS = 1000  # the most frequent marker words keep a probability of their own
RARE = "*"  # stands for all others
UNKNOWN = "unknown"  # role where no transcript was labelled
TURN = "<|{role}|>\n{text}\n<|end|>"


def observe(lines: list[str]) -> list[tuple[str, str]]:
    """A line's marker word (or none), and its shape: what stands before it,
    how long it is, and whether it asks."""
    seen, before = [], "top"
    for line in lines:
        found = MARKER.match(line)
        shape = f"{before} {min(len(line.strip()), 240).bit_length()} {line.rstrip().endswith('?'):d}"
        seen.append((found[1].lower() if found else "", shape))
        before = "text" if line.strip() else "gap"
    return seen


@dataclass
class Speakers:
    """Log probabilities. States 2i and 2i + 1: role i begins, goes on."""

    roles: list[str]
    first: np.ndarray
    step: np.ndarray
    marks: dict[str, np.ndarray]
    shapes: dict[str, np.ndarray]
    other: tuple[np.ndarray, np.ndarray]  # unknown marker, unknown shape
    names: frozenset[str] = frozenset()  # marker words that name a speaker

    def states(self, score: np.ndarray) -> list[int]:
        """The likeliest states of lines, by what each state makes of each line."""
        best, came = self.first + score[0], np.zeros(score.shape, np.int32)
        for i in range(1, len(score)):
            ways = best[:, None] + self.step
            came[i] = ways.argmax(0)
            best = ways.max(0) + score[i]
        state, path = int(best.argmax()), []
        for i in range(len(score) - 1, -1, -1):
            path.append(state)
            state = int(came[i][state])
        return path[::-1]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """(role, text) of each turn of a transcript. A turn keeps all its
        words but the speaker marker that it opens with."""
        lines = text.split("\n")
        seen = [(m if m in self.marks or not m else RARE, s) for m, s in observe(lines)]
        score = np.array([self.marks.get(m, self.other[0]) + self.shapes.get(s, self.other[1]) for m, s in seen])
        turns: list[tuple[str, list[str]]] = []
        for line, (mark, _), state in zip(lines, seen, self.states(score), strict=True):
            if state % 2 == 0 or not turns:
                turns.append((self.roles[state // 2], [MARKER.sub("", line) if mark in self.names else line]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(said).strip()) for role, said in turns]


def learn_speakers(labelled: DataFrame) -> Speakers:
    """Count the model's probabilities on all labelled transcripts: a column
    ``lines`` of (role, begins, marked, line) structs, in order. ``marked``
    tells a line that opens with a speaker marker from one like "Note: ...".

    Marker words beyond the most frequent share one probability, and count as
    speakers if most of them were. Without labelled transcripts, each is one
    turn of an unknown role.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for lines in batch["lines"].to_pylist():
                before = ""
                for line, (mark, shape) in zip(lines or [], observe([x["line"] or "" for x in lines or []]), strict=True):
                    state = f"{line['role']}\t{int(not line['begins'])}"
                    counts.update([("step", before, state), ("mark", mark, state), ("shape", shape, state)])
                    if mark:
                        counts["name", mark, "speaker" if line["marked"] else "word"] += 1
                    before = state
        kinds, values, states = zip(*counts, strict=True) if counts else [[]] * 3
        columns = [pa.array(x, pa.string()) for x in (kinds, values, states)] + [pa.array(counts.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["kind", "value", "state", "n"])

    counts = labelled.select("lines").mapInArrow(count, "kind string, value string, state string, n long").groupBy("kind", "value", "state").agg(F.sum("n").alias("n"))
    common = counts.where("kind = 'mark'").groupBy("value").agg(F.sum("n").alias("times")).orderBy(F.desc("times"), "value").limit(MOST_MARKERS)
    rare = F.expr("kind in ('mark', 'name') and value <> '' and times is null")
    pooled = counts.join(F.broadcast(common), "value", "left").withColumn("value", F.when(rare, RARE).otherwise(F.col("value")))
    rows = pooled.groupBy("kind", "value", "state").agg(F.sum("n").alias("n")).collect()  # markers are bounded, shapes and states few
    named = {r.value: 0 for r in rows if r.kind == "name"}
    for r in rows:
        if r.kind == "name":
            named[r.value] += r.n if r.state == "speaker" else -r.n
    rows = [r for r in rows if r.kind != "name"]
    roles = sorted({r.state.split("\t")[0] for r in rows})
    if not roles:
        return Speakers([UNKNOWN], np.array([0, -np.inf]), np.array([[-np.inf, 0]] * 2), {}, {}, (np.zeros(2),) * 2)
    number = {f"{role}\t{k}": 2 * i + k for i, role in enumerate(roles) for k in (0, 1)}
    tables: dict[str, dict[str, np.ndarray]] = {"step": {}, "mark": {}, "shape": {}}
    for r in rows:
        tables[r.kind].setdefault(r.value, np.full(len(number), 0.1))[number[r.state]] += r.n
    total = sum(tables["shape"].values())
    step = np.full((len(number), len(number)), 0.1)
    for before, to in tables["step"].items():
        if before:
            step[number[before]] = to
    first = tables["step"][""] * (np.arange(len(number)) % 2 == 0) + 1e-9
    marks, shapes = ({k: np.log(v / total) for k, v in tables[kind].items()} for kind in ("mark", "shape"))
    names = frozenset(word for word, more in named.items() if more > 0)
    return Speakers(roles, np.log(first / first.sum()), np.log(step / step.sum(1, keepdims=True)), marks, shapes, (np.log(0.1 / total),) * 2, names)


def parse_transcripts(transcripts: DataFrame, speakers: Speakers, id_col: str = "conv_id", text_col: str = "transcript") -> DataFrame:
    """One row per transcript: conv_id, turns (role, text) and rendered, all
    turns in the fixed layout.

    A null or empty transcript has no turns and renders as an empty text. Rows
    that share an id, or have none, are parsed each for itself.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(speakers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [shared.value.turns(text) if text and text.strip() else [] for text in batch["transcript"].to_pylist()]
            rendered = ["\n".join(TURN.format(role=role, text=text) for role, text in t) for t in turns]
            listed = [[{"role": role, "text": text} for role, text in t] for t in turns]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(listed, kind), pa.array(rendered, pa.string())], ["conv_id", "turns", "rendered"])

    rows = transcripts.select(F.col(id_col).cast("long").alias("conv_id"), F.col(text_col).cast("string").alias("transcript"))
    return rows.mapInArrow(run, "conv_id long, turns array<struct<role:string,text:string>>, rendered string")
