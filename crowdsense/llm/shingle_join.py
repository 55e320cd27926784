"""Exact join of documents whose sets of word shingles are alike.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least ``percent`` / 100. The join must not miss a link, nor
compare all pairs.

Method (partitioning the universe of shingles): sets of similar size share a
size band. In a band, linked sets differ in at most H shingles, so when
shingles are dealt by hash into more than H segments, some segment holds the
same shingles in both sets. Each set is indexed under the contents of its
segments. What a set spends is allocated by its own contents: with more than
H filled segments their contents alone are enough; otherwise it also pays for
the contents less any one shingle, which match at one difference; and a set
whose shingles fell into too few segments even for that is indexed under each
shingle.

Candidates are checked exactly. So that a large group of near copies costs no
pair for every two members, each index entry is first compared with one
member, the one with the fewest shingles of its own; what links becomes one
component, and only pairs across components are left to compare.

Two filters keep rows out early without losing a link: texts with equal sets
go on as one, and so do only sets of which enough shingles occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.llm.recurrence import with_shared_members
from crowdsense.llm.shared import map_batches, saved, texts_of
from crowdsense.llm.sketch import hit_cells, seen, size_for
from crowdsense.llm.words import Rolling, WordHash, Words, mix, words_of
from crowdsense.operators.components import components_of_saved

SHINGLE = 5
PERCENT = 80
_INDEXED = 1000  # sets whose index entries a task makes at a time
_COUNTED = 1 << 25  # shingles, about, that are counted to tell those of one set
_CELLS = 256  # of a set's sketch
_SKETCHED = 400  # shingles up to which sketches alone tell most sets apart

_WORD, _SHINGLES = WordHash(11, lower=True), Rolling(12)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each document, and where each
    document's begin. A document of fewer words is one shingle."""
    start = words.windows(size)
    row = np.searchsorted(words.first, start, "right") - 1
    end = start + size
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    start, end, row = np.r_[start, words.first[short]], np.r_[end, words.first[short + 1]], np.r_[row, short]
    hashes = _SHINGLES.runs(_WORD(words), start, end)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[new], row[new]
    return hashes, np.searchsorted(row, np.arange(words.rows + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _long_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32), pa.array(values.view(np.int64)))


def band_limits(percent: int, size: int) -> list[int]:
    """Upper size of each band up to ``size``: a set and any larger partner
    are in the same band or in neighbouring ones."""
    limits = [1]
    while limits[-1] < size:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return limits


def index_keys(hashes: np.ndarray, limit: int, percent: int) -> np.ndarray:
    """Keys under which a set is indexed among sets of up to ``limit``
    shingles and their larger partners."""
    differences = limit * (100 - percent) // percent
    segments = (differences + 1) * 5 // 4 + (differences > 0)
    space = np.uint64(limit * 2 + 1)
    drawn = mix(hashes ^ mix(np.array([space]))[0])
    segment = (drawn >> np.uint64(33)) % np.uint64(segments)
    order = np.argsort(segment, kind="stable")
    segment, drawn = segment[order], mix(drawn[order])
    first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    contents = np.add.reduceat(drawn, first)
    where = mix(segment[first] + space * np.uint64(1 << 32))
    keys = [contents ^ where]
    if len(first) <= differences:
        lengths = np.diff(np.r_[first, len(drawn)])
        less_one = np.repeat(contents, lengths) - drawn
        keys.append((less_one ^ np.repeat(where, lengths))[np.repeat(lengths > 1, lengths)])
        if np.minimum(lengths, 2).sum() <= differences:
            keys.append(drawn ^ space)
    return np.unique(np.concatenate(keys))


def _alike(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    return (100 + percent) * overlap >= percent * (a + b)


def _odd_cells(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A sketch of each set of ``n`` shingles, as four longs: which of its
    cells an odd number of shingles falls into. Two sketches differ in no more
    cells than the sets do in shingles."""
    cells = np.repeat(np.arange(len(n)) * _CELLS, n) + (mix(hashes) >> np.uint64(56)).astype(np.int64)
    odd = np.bincount(cells, minlength=len(n) * _CELLS) % 2 == 1
    return np.packbits(odd).view(np.uint64)


def _checked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b, ...) whose sets are alike."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(one, "a").join(two, "b").where(_alike(overlap, F.size("of_a"), F.size("of_b"), percent)).select(pairs.columns)


def _met(sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of sets that share an index key: b is the one of
    all under the key with the fewest shingles of its own, a each other one.

    Every entry is sent once, to meet the others under its key. A filter of a
    fixed size would spare most of them only while the input is small."""

    def keys_of(shingles: pa.Scalar) -> np.ndarray:
        hashes = shingles.values.to_numpy(zero_copy_only=False).view(np.uint64)
        return np.concatenate([index_keys(hashes, limit, percent) for limit in band_limits(percent, len(hashes))[-2:]])

    def entries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = batch["shingles"].value_lengths().to_numpy(zero_copy_only=False) - batch["support"].to_numpy(zero_copy_only=False)
        for start in range(0, batch.num_rows, _INDEXED):
            part = slice(start, start + _INDEXED)
            keys = list(map(keys_of, batch["shingles"][part]))
            columns = [np.repeat(x[part], list(map(len, keys))) for x in (batch["doc_id"].to_numpy(zero_copy_only=False), own.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), *map(pa.array, columns)], ["key", "doc_id", "own"])

    centre = F.min(F.struct("own", "doc_id")).over(Window.partitionBy("key"))["doc_id"]
    indexed = map_batches(sets, entries, "key long, doc_id long, own int")
    return indexed.select(F.col("doc_id").alias("a"), centre.alias("b")).where("a <> b").distinct()


def _components(sets: DataFrame, percent: int) -> DataFrame:
    """The component (id, component) of every one of ``sets`` (doc_id, support,
    odd_cells, shingles) that links; support is how many of its shingles occur
    elsewhere."""
    met = saved(_met(sets, percent))
    found = saved(_checked(met, sets, percent))

    # Whatever shares a key with a centre but isn't in its component is still
    # to be compared with that component, and with the others in that position.
    named = components_of_saved(found)
    a, b = named.toDF("a", "a_in"), named.toDF("b", "b_in")
    apart = met.join(a, "a", "left").join(b, "b", "left").select("a", "b", F.coalesce("a_in", "a").alias("component"), F.coalesce("b_in", "b").alias("main"))
    apart = saved(apart.where("component <> main"))
    outside = apart.select("main", F.col("a").alias("doc_id"), "component").distinct()
    inside = named.select(F.col("component").alias("main"), F.col("id").alias("doc_id"), "component")
    inside = inside.join(apart.select("main"), "main", "left_semi").union(apart.select("main", F.col("b").alias("doc_id"), F.col("main").alias("component")))
    # Many may be left in one position, so they meet by their sketches, and only
    # large sets, whose sketches tell little, take their shingles along.
    known = sets.select("doc_id", F.when(F.size("shingles") > _SKETCHED, F.col("shingles")).alias("many"), F.size("shingles").alias("n"), "support", "odd_cells")
    x, y = outside.join(known, "doc_id").alias("x"), outside.union(inside).distinct().join(known, "doc_id").alias("y")
    n_x, n_y = F.col("x.n"), F.col("y.n")
    differ = sum(F.bit_count(F.col("x.odd_cells")[i].bitwiseXOR(F.col("y.odd_cells")[i])) for i in range(_CELLS // 64))
    overlap = F.when(F.expr("x.many is not null and y.many is not null"), F.size(F.array_intersect("x.many", "y.many"))).otherwise(F.least(n_x, n_y))
    across = (
        F.expr("x.main = y.main and x.component <> y.component and (y.component = y.main or x.doc_id < y.doc_id)")
        & _alike(F.least("x.support", "y.support", n_x, n_y), n_x, n_y, percent)
        & _alike((n_x + n_y - differ) / 2, n_x, n_y, percent) & _alike(overlap, n_x, n_y, percent)
    )
    near = x.join(y, across).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.component").alias("a_in"), F.col("y.component").alias("b_in"))
    links = saved(_checked(near.distinct(), sets, percent).select(F.col("a_in").alias("a"), F.col("b_in").alias("b")).distinct())
    merged = components_of_saved(links)
    named = named.union(merged.select("id", F.col("id").alias("component"))).distinct()
    merged = merged.select(F.col("id").alias("part"), F.col("component").alias("whole"))
    return named.join(merged, F.col("component") == F.col("part"), "left").select("id", F.coalesce("whole", "component").alias("component"))


def _some_ids(ids: DataFrame) -> Broadcast:
    """A sketch of a column ``doc_id``, two to eight bytes an id, for all
    tasks. It has every id, and seldom one that isn't there."""

    def listed(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch["doc_id"].drop_null().to_numpy(zero_copy_only=False).view(np.uint64)

    return ids.sparkSession.sparkContext.broadcast(hit_cells(ids, listed, size_for(8 * ids.count(), most=27), depth=2, times=1))


def link_similar_documents(
    docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the
    smallest doc_id reachable over links (its own where nothing links).

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer than ``shingle`` words is one shingle; a null or empty text
    has none and links with nothing. A row without an id links with nothing
    and has no component. Rows sharing an id are one member.
    """
    texts = texts_of(docs, id_col, text_col)
    spark = docs.sparkSession

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in words_of(batch["text"]):
            hashes, first = shingle_sets(words, shingle)
            sums = (_sums(hashes, first), _sums(mix(hashes), first))
            columns = [batch["doc_id"].slice(words.first_row, words.rows), pa.array(np.diff(first)), *(pa.array(x.view(np.int64)) for x in sums)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "d1", "d2"])

    sizes = saved(map_batches(texts, measure, "doc_id long, n_shingles long, d1 long, d2 long"))
    same = ["n_shingles", "d1", "d2"]
    classes = sizes.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0

    def sets_in(chosen: Broadcast) -> Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Ids, shingles and where each set's begin, of the chosen documents."""

        def sets_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            batch = batch.filter(batch["doc_id"].is_valid())
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            keep = seen(chosen.value, ids.view(np.uint64))
            ids = ids[keep]
            for words in words_of(batch["text"].filter(pa.array(keep))):
                yield ids[words.first_row: words.first_row + words.rows], *shingle_sets(words, shingle)

        return sets_of

    one_each = _some_ids(classes.select(F.col("first_id").alias("doc_id")))
    likely = saved(with_shared_members(texts, sets_in(one_each), total, percent))
    one_each.destroy()
    chosen = _some_ids(likely)

    def shared_sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for ids, hashes, first in sets_in(chosen)(batch):
            yield pa.RecordBatch.from_arrays([pa.array(ids), _long_lists(hashes, np.diff(first))], ["doc_id", "shingles"]).filter(pa.array(np.diff(first) > 0))

    some = saved(map_batches(texts, shared_sets, "doc_id long, shingles array<long>"))
    chosen.destroy()

    # Counted again among the sets that are left, shingles of one set stand out.
    # Of very many, only a share is looked at: the others count as shared.
    left = some.agg(F.sum(F.size("shingles"))).first()[0] or 0
    every = np.uint64(left // _COUNTED + 1)

    def looked_at(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes = batch["shingles"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        return hashes, mix(hashes) % every == 0

    def listed(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        hashes, some_of_them = looked_at(batch)
        yield hashes[some_of_them]

    again = spark.sparkContext.broadcast(hit_cells(some, listed, size_for(2 * left // int(every), most=27), depth=1))

    def supported(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n = batch["shingles"].value_lengths().to_numpy(zero_copy_only=False)
        hashes, some_of_them = looked_at(batch)
        found = np.ones(len(hashes), np.int64)
        found[some_of_them] = seen(again.value, hashes[some_of_them])
        support = _sums(found, np.r_[0, np.cumsum(n)])
        odd = _long_lists(_odd_cells(hashes, n), np.full(len(n), _CELLS // 64))
        out = pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(support), odd, batch["shingles"]], ["doc_id", "support", "odd_cells", "shingles"])
        yield out.filter(pa.array(100 * support >= percent * n))

    sets = saved(map_batches(some, supported, "doc_id long, support long, odd_cells array<long>, shingles array<long>"))
    again.destroy()
    components = _components(sets, percent).withColumnRenamed("id", "first_id")
    return (
        sizes.join(classes, same, "left").join(components, "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
    )
