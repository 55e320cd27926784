"""Source divergence audit: how differently the sources of a language use words.

Terms count that stand in at least ``least`` documents of a language. They are
found by refining prefixes, as in an iceberg query: of all terms the first 8
bytes are taken, and prefixes found in too few documents are dropped with every
term under them; then the first 16 bytes of what is left, 32, and so on,
until only complete terms remain. The long tail of rare terms so leaves early.

Every task hands on its rare terms by document, and others by source with the
note that they have enough documents. That keeps the table small and spreads
frequent terms and prefixes over tasks.

A source's smoothed share of a term, in billionths, is compared with that of
another source or of the whole language by a chi-square distance in whole
numbers, so results are exact and the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.llm.shared import stored
from crowdsense.llm.words import SEPARATORS, Words, words_of

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
FIRST_PREFIX = 8  # bytes
ENOUGH = -1  # in place of documents: a task found the least number of them
COUNTED = -2  # more counts of such a term
_SLICE = 1 << 21  # bytes of text that a task counts at a time
_HELD = 1 << 20  # rows that it holds before it hands them on
_PAIRS = 1 << 20  # pairs of a term's sources that it compares at a time
_FOUND = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("doc", pa.int64())])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _codes(values: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's place among the distinct ones, and those."""
    coded = (values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values).dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _terms(words: Words) -> pa.Array:
    letters = _LOWER[words.data[~SEPARATORS["letters"][words.data]]]
    offsets = np.r_[0, np.cumsum(words.end - words.start)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def _first(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def _few(term: np.ndarray, source: np.ndarray, doc: np.ndarray, n: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Rows (term, source, document, count) anew, as few as will do: one for
    each document of a term in fewer than ``least``, else one for each source."""
    order = np.lexsort((doc, term))
    term, source, doc, n = term[order], source[order], doc[order], n[order]
    first = _first(term)
    size = np.diff(np.r_[first, len(term)])
    many = np.repeat((size >= least) | (doc[first] < 0), size)
    few = tuple(x[~many] for x in (term, source, doc, n))
    term, source, n = term[many], source[many], n[many]
    group = term * (source.max(initial=0) + 1) + source
    order = np.argsort(group)
    first = _first(group[order])
    term, source, n = term[order[first]], source[order[first]], np.add.reduceat(n[order], first) if len(n) else n
    doc = np.full(len(term), COUNTED)
    doc[_first(term)] = ENOUGH
    return tuple(np.r_[x, y] for x, y in zip(few, (term, source, doc, n), strict=True))


def _table(values: tuple[pa.Array, ...], codes: tuple[np.ndarray, ...], doc: np.ndarray, n: np.ndarray) -> pa.Table:
    """Language, source and term stay numbers until they are handed on."""
    coded = (pa.DictionaryArray.from_arrays(pa.array(c), v.cast(pa.large_string())) for c, v in zip(codes, values, strict=True))
    return pa.table([*coded, n, doc], _FOUND.names)


def _merged(parts: list[pa.Table], least: int) -> pa.Table:
    held = pa.concat_tables(parts).unify_dictionaries().combine_chunks()
    lang, source, term = (held[c].chunk(0) for c in ("lang", "source", "term"))
    key = lang.indices.to_numpy() * len(term.dictionary) + term.indices.to_numpy()
    key, of, doc, n = _few(key, source.indices.to_numpy(), held["doc"].to_numpy(), held["n"].to_numpy(), least)
    codes = key // len(term.dictionary), of, key % len(term.dictionary)
    return _table((lang.dictionary, source.dictionary, term.dictionary), codes, doc, n)


def count_terms(docs: DataFrame, least: int) -> DataFrame:
    """Terms of ``docs`` (text, lang, source) as their tasks find them: how
    often (n) a document has a term, or, of a term in enough documents, how
    often a source has it. One row of such a term has ENOUGH as its document,
    the others COUNTED."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows, seen = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            (lang, langs), (source, sources) = _codes(batch["lang"]), _codes(batch["source"])
            for words in words_of(batch["text"], "letters", _SLICE):
                if not len(words.start):
                    continue
                (term, terms), row = _codes(_terms(words)), words.row + words.first_row
                places = np.sort((lang[row] * len(terms) + term) * len(batch) + row)
                first = _first(places)
                key, row = np.divmod(places[first], len(batch))
                key, of, doc, n = _few(key, source[row], row + seen, np.diff(np.r_[first, len(places)]), least)
                parts.append(_table((langs, sources, terms), (key // len(terms), of, key % len(terms)), doc, n))
                rows += len(n)
                if rows > _HELD:
                    parts = [_merged(parts, least)]
                    rows = len(parts[0])
                    if rows > _HELD // 2:
                        yield from out(parts[0])
                        parts, rows = [], 0
            seen += len(batch)
        if parts:
            yield from out(_merged(parts, least))

    def out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        return (batch.cast(_FOUND) for batch in rows.to_batches(1 << 16))

    return docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n long, doc long")


def frequent_terms(terms: DataFrame, least: int, first_prefix: int = FIRST_PREFIX) -> DataFrame:
    """The (lang, term) of ``terms`` (lang, term, doc) in ``least`` documents.
    ENOUGH as a document stands for so many."""
    kept, size = None, first_prefix
    left = terms.select("lang", "term", "doc")
    while True:
        # A term that ends here is a key of its own beside the longer ones.
        key = ["lang", "prefix", "whole"]
        level = left.withColumn("whole", F.octet_length("term") <= size).withColumn("prefix", F.expr(f"substring(cast(term as binary), 1, {size})"))
        held = level.select(*key, "doc").distinct().groupBy(*key).agg(F.count("*").alias("docs"), F.min("doc").alias("lowest"))
        held = stored(held.where((F.col("docs") >= least) | (F.col("lowest") == ENOUGH)).select(*key))
        complete = held.where("whole").select("lang", F.col("prefix").cast("string").alias("term"))
        kept = complete if kept is None else kept.union(complete)
        left = stored(level.where("not whole").join(held.where("not whole").hint("shuffle_hash"), ["lang", "prefix"], "left_semi").select("lang", "term", "doc"))
        size *= 2
        if left.isEmpty():
            return kept


def _share(count: str, total: str, terms: str = "v") -> Column:
    """Smoothed share in billionths; sums of any size stay exact."""
    return F.expr(f"1 + (1000000000 * cast({count} + 1 as decimal(20, 0))) div cast({total} + {terms} as decimal(20, 0))")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def _shared_terms(terms: DataFrame) -> DataFrame:
    """What terms that both sources of a pair use add to its distance, beyond
    what each of them adds alone: rows lang, source, item, value, to be summed.

    ``terms`` has lang and ``uses``, the sources of a term with their share of
    it (p) and of a term that they don't have (none)."""

    def far(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses, size = batch["uses"].flatten(), batch["uses"].value_lengths().to_numpy(zero_copy_only=False)
            term = np.repeat(np.arange(len(size)), size)
            lang, langs = _codes(batch["lang"])
            source, sources = _codes(uses.field("source"))
            p, none = (uses.field(c).to_numpy() for c in ("p", "none"))
            first, others = np.cumsum(size) - size, np.cumsum(size[term])
            start = 0
            while start < len(term):  # some uses at a time, each with all others of its term
                end = max(start + 1, int(np.searchsorted(others, others[start] + _PAIRS, "right")))
                times = size[term[start:end]]
                a = np.repeat(np.arange(start, end), times)
                b = np.arange(len(a)) + np.repeat(first[term[start:end]] - np.cumsum(times) + times, times)
                value = far(p[a], p[b]) - far(p[a], none[b]) - far(none[a], p[b]) + far(none[a], none[b])
                pair = (lang[term[a]] * len(sources) + source[a]) * len(sources) + source[b]
                found = pa.table({"pair": pair, "value": value}).group_by("pair", use_threads=False).aggregate([("value", "sum")])
                pair = found["pair"].to_numpy()
                names = [langs.take(pa.array(pair // len(sources) ** 2)), *(sources.take(pa.array(x % len(sources))) for x in (pair // len(sources), pair))]
                yield from pa.table([*names, found["value_sum"]], ["lang", "source", "item", "value"]).to_batches()
                start = end

    return terms.select("lang", "uses").mapInArrow(run, "lang string, source string, item string, value long").where("source <> item")


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """For every source of every language, in ``part`` 'pair' its distance
    (``value``) from each other source of the language (``item``), and in
    ``part`` 'term' the ``top`` terms that it uses most in excess of the whole
    language; ``rank`` counts from 1 by value, then by item.

    ``docs`` has text, lang and source. Each row is a document; a null counts
    as empty text, language or source. Terms are runs of ASCII letters and of
    anything beyond ASCII, A-Z in lower case. Sources without terms are
    compared too. In a language without frequent terms all distances are 0.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    found = stored(count_terms(docs, least))
    frequent = stored(frequent_terms(found.where(F.col("doc") != COUNTED), least))
    # Frequent terms are few beside the counts, which so needn't be sorted.
    counts = found.join(frequent.hint("shuffle_hash"), ["lang", "term"], "left_semi")
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")))

    used = frequent.groupBy("lang").agg(F.count("*").alias("v"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(used, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.select("lang", "source", F.coalesce("v", F.lit(0)).alias("v"), F.coalesce("total", F.lit(0)).alias("total"))
    groups = stored(groups.withColumn("none", F.when(F.col("v") > 0, _share("0", "total"))))
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))
    terms = shares.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.collect_list(F.struct("source", "p", "none")).alias("uses"))
    terms = stored(terms.join(groups.groupBy("lang").agg(F.first("v").alias("v"), F.sum("total").alias("total")), "lang").withColumn("q", _share("n", "total")))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    over = terms.select("lang", "term", "q", F.inline("uses")).where("p > q")
    over = over.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    over = over.withColumn("rank", ranked).where(F.col("rank") <= top)

    # Most terms are in few of many sources. A pair's sum over all terms starts
    # as if neither source had any, is corrected for the terms of either, which
    # only takes how often each share occurs, and then for those of both.
    pairs = groups.select("lang", "source", F.col("none").alias("a0"), "v").join(groups.select("lang", F.col("source").alias("item"), F.col("none").alias("b0")), "lang")
    pairs = pairs.where("source <> item")
    often = terms.select("lang", F.inline("uses")).groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    neither = _distance("a0", "b0")
    one, other = f"times * ({_distance('p', 'b0')} - {neither})", f"times * ({_distance('a0', 'p')} - {neither})"
    sums = (
        pairs.select("lang", "source", "item", F.expr(f"coalesce(v * ({neither}), 0)").alias("value"))
        .union(pairs.join(often, ["lang", "source"]).select("lang", "source", "item", F.expr(one)))
        .union(pairs.join(often.withColumnRenamed("source", "item"), ["lang", "item"]).select("lang", "source", "item", F.expr(other)))
        .union(_shared_terms(terms))
    )
    apart = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return apart.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", ranked).union(over)
