"""Connected components of a large set of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsense.config import saved

LINKS_PER_FILE = 1 << 16
LINKS_AT_ONCE = 1 << 20


def _drawn(name: str, turn: int) -> Column:
    return F.struct(F.xxhash64(name, F.lit(turn)).alias("order"), F.col(name).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """Every id in ``links`` (columns a and b, of any sortable type) with the smallest id it
    reaches, as (id, component).

    Each round, every id takes the name of the neighbour (or itself) that
    comes first in an order drawn anew for the round, and links are rewritten
    to the new names. The names left shrink by a constant factor on average,
    so long chains take few rounds. Links stay distributed throughout: names
    are merged in, never broadcast, since a broadcast has to fit the driver.

    A round is kept in as many files as its links need, not one per shuffle
    partition: late rounds have few links, and every file costs a request to
    the shared storage, or on a local disk a process that sets its mode.
    """
    edges = saved(links.where("a is not null and b is not null").select("a", "b").distinct())
    names = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    steps: list[DataFrame] = []
    most = 1
    while True:
        edges = edges.where("a <> b")
        left = edges.count()
        if not left:
            break
        files = left // LINKS_PER_FILE + 1
        most = max(most, files)
        both = edges.union(edges.select("b", "a"))
        step = (
            both.groupBy(F.col("a").alias("name")).agg(F.min(_drawn("b", len(steps))).alias("best"))
            .select("name", F.least("best", _drawn("name", len(steps)))["id"].alias("to"))
        )
        step = saved(step.coalesce(files))
        steps.append(step)
        renamed = edges.join(step.toDF("a", "a2").hint("merge"), "a").join(step.toDF("b", "b2").hint("merge"), "b")
        edges = saved(renamed.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct().coalesce(files))

    if not steps:
        return names.select("id", F.col("id").alias("component"))
    # Few names are left after the last round, so names are followed from there.
    final = steps.pop()
    for step in reversed(steps):
        later = final.toDF("to", "last").hint("merge")
        final = step.join(later, "to", "left").select("name", F.coalesce("last", "to").alias("to"))
    names = names.join(final.toDF("id", "name").hint("merge"), "id", "left").select("id", F.coalesce("name", "id").alias("name"))
    names = saved(names.coalesce(most))
    smallest = names.groupBy("name").agg(F.min("id").alias("component"))
    return names.join(smallest.hint("merge"), "name").select("id", "component")


def _merged(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in the links from ``a`` to ``b``, and the smallest it reaches."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    name = np.arange(len(ids))
    while (name[a] != name[b]).any():
        x, y = name[a], name[b]
        np.minimum.at(name, np.maximum(x, y), np.minimum(x, y))
        while (name[name] != name).any():
            name = name[name]
    return ids, ids[name]


def components_of_saved(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """As ``connected_components``, saved too, for links between longs that are
    saved already and hold no nulls.

    Up to ``at_once`` links are merged by one task in a moment, where rounds
    would start several jobs each. More links take the rounds.
    """
    if links.count() > at_once:
        return saved(connected_components(links))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches]
        if ends:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _merged(*np.concatenate(ends, 1)))), ["id", "component"])

    return saved(links.select("a", "b").coalesce(1).mapInArrow(merge, "id long, component long"))
