"""Approximate nearest neighbours by a permutation index.

Some vectors serve as pivots. Every vector is represented by the order of its
nearest pivots: neighbours see the pivots in much the same order. The index
posts each vector in the inverted files of those pivots, with the pivot's place
in its order. A search reads the files of the query's own nearest pivots, adds
up how far places differ (the footrule distance), and reranks the best share of
vectors by their true distance.

The index is a table of segments, each with the files of up to
``SEGMENT`` vectors, so it is built without a shuffle, and no file grows with
the table, however many vectors are alike. Every segment answers all queries,
and the answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.llm.shared import saved

PIVOTS = 512
NEAREST = 128  # pivots in a vector's order; it must stay below 256
SHARE = 0.1  # of a segment's vectors are reranked, those with equal footrule
LEAST_RERANKED = 500  # distances included, and at least so many
SEGMENT = 1 << 14
QUERIES_AT_ONCE = 1 << 14


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and vector (doubles) of the rows that take part: those with an
    id, and a vector of the usual length that isn't zero and has neither null
    nor non-finite components."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    rows = rows.where("vec_id is not null and vector is not null").where(finite)
    length = rows.agg(F.expr("mode(size(vector), true)")).first()[0]
    return rows.where(F.size("vector") == length) if length else rows


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` pivots of each vector, nearest first."""
    far = (pivots**2).sum(1) - 2 * (vectors @ pivots.T)
    some = np.argpartition(far, nearest - 1, axis=1)[:, :nearest]
    return np.take_along_axis(some, np.argsort(np.take_along_axis(far, some, 1), axis=1, kind="stable"), 1)


def index_vectors(vectors: DataFrame, pivots: np.ndarray, nearest: int = NEAREST) -> DataFrame:
    """Segments of ``vectors`` (vec_id, vector): their ids and vectors, and
    for all pivots the inverted files one after another: members (numbers
    within the segment) and the pivot's place in the order of each."""
    nearest = min(nearest, len(pivots))

    def segment(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        order = nearest_pivots(rows, pivots, nearest)
        by_pivot = np.argsort(order.ravel().astype(np.uint16), kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))
        columns = ids, rows, ends, (by_pivot // nearest).astype(np.uint16), (by_pivot % nearest).astype(np.uint8)
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in columns], ["ids", "vectors", "ends", "members", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = np.zeros(0, np.int64), np.zeros((0, pivots.shape[1]))
        for batch in batches:
            if len(batch):
                ids, rows = np.r_[ids, batch["vec_id"].to_numpy()], np.concatenate([rows, _matrix(batch["vector"])])
            while len(ids) >= SEGMENT:
                yield segment(ids[:SEGMENT], rows[:SEGMENT])
                ids, rows = ids[SEGMENT:], rows[SEGMENT:]
        if len(ids):
            yield segment(ids, rows)

    return vectors.mapInArrow(run, "ids binary, vectors binary, ends binary, members binary, places binary")


def _answers(index: DataFrame, queries: Broadcast, k: int, share: float, least: int) -> DataFrame:
    """The ``k`` nearest vectors that each segment finds for every query."""

    def search(segment: dict[str, bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        query_ids, points, orders = queries.value
        ids, ends = (np.frombuffer(segment[c], np.int64) for c in ("ids", "ends"))
        vectors = np.frombuffer(segment["vectors"]).reshape(len(ids), -1)
        members, places = np.frombuffer(segment["members"], np.uint16), np.frombuffer(segment["places"], np.uint8).astype(np.int16)
        starts, nearest = np.r_[0, ends[:-1]], orders.shape[1]
        reranked = max(least, int(share * len(ids)))
        for query, point, order in zip(query_ids, points, orders, strict=True):
            near = np.arange(len(ids))
            if reranked < len(ids):
                # A pivot outside a vector's order counts as next after its last.
                files = [slice(starts[p], ends[p]) for p in order]
                nearer = np.concatenate([nearest - place - np.abs(places[f] - place) for place, f in enumerate(files)])
                saved_steps = np.bincount(np.concatenate([members[f] for f in files]), nearer, len(ids))
                near = np.flatnonzero(saved_steps >= np.partition(saved_steps, -reranked)[-reranked])
            near = near[ids[near] != query]
            distance = np.sqrt(((vectors[near] - point) ** 2).sum(1))
            best = np.lexsort((ids[near], distance))[:k]
            yield np.full(len(best), query), ids[near[best]], distance[best]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                found = [np.concatenate(c) for c in zip(*search(segment), strict=True)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    return index.mapInArrow(run, "query_id long, vec_id long, score double")


def search_nearest(
    vectors: DataFrame, is_query: str, k: int = 10, pivots: int = PIVOTS, nearest: int = NEAREST,
    share: float = SHARE, least: int = LEAST_RERANKED, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``vectors`` that meets
    the SQL condition ``is_query`` on vec_id: query_id, rank (from 1), vec_id
    and score, the Euclidean distance in doubles. Ties go to the smaller id.

    All rows but those with the query's own id are candidates, each for itself,
    also where ids or vectors repeat; an id that repeats among the queries asks
    once, with the smallest of its vectors. Rows left out by ``usable_vectors``
    take no part. Tables of up to ``least`` vectors a segment are searched
    exactly; a larger ``share`` finds more and takes longer.

    Pivots are a sample of ``pivots`` vectors, drawn by id. Queries are sent to
    the segments some at a time.
    """
    spark, rows = vectors.sparkSession, usable_vectors(vectors, id_col, vector_col)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(pivots).select("vector").toArrow()
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    if drawn.num_rows:
        points = _matrix(drawn["vector"].combine_chunks())
        index = saved(index_vectors(rows, points, nearest))
        asked = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
        turns = -(-asked.count() // QUERIES_AT_ONCE)
        for turn in range(turns):
            some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).orderBy("vec_id").toArrow()
            if some.num_rows:
                queries = _matrix(some["vector"].combine_chunks())
                sent = spark.sparkContext.broadcast((some["vec_id"].to_numpy(), queries, nearest_pivots(queries, points, min(nearest, len(points)))))
                found = found.union(saved(_answers(index, sent, k, share, least)))
                sent.destroy()
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", best.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
