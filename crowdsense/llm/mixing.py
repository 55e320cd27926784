"""Mixing sources to target weights.

Each source gets a target number of words; the mix takes whole documents until
it is met. A source smaller than its target is repeated in complete epochs
first, and only what is left is drawn from it.

The draw is weighted sampling without replacement by exponential keys
(Efraimidis and Spirakis): a document with weight w gets the key -ln(u) / w,
with u drawn from its id, and those with the smallest keys go first. The
budget is cut from running sums in that order. A source may hold a large part
of all documents, so its order is first summed by slices of the key; only the
one slice in which the budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.llm.shared import saved

WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
SLICES = 1024  # for each factor of e that keys differ by; none holds over 1 in 2,700 rows of equal weight
WORD = r"[^\x20\x09-\x0D]+"


def letter_share(text: Column) -> Column:
    """A plain quality weight, 0.05 to 1: the share of letters in a text."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order (null last) weigh ``weights``, repeating, and
    share the total of all sizes. No target exceeds ``max_epochs`` times its
    source; the excess is shared by weight among the others.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    every = Window.partitionBy()
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    cap = max_epochs * F.col("source_size")
    # Sources fill up in the order of cap / weight; the common level is the
    # highest that what is left allows at any point of that order.
    fill = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("total", F.sum("source_size").over(every))
        .withColumn("level", (F.col("total") - full) / open_weight)
        .withColumn("level", F.max("level").over(every))
        .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight")))
        .drop("weight", "total", "level")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, quality: Column | None = None,
    seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", carry: Column | None = None,
) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size (words),
    source_size, target (of its source), copies (how often the document goes
    in) and taken (copies times size).

    ``quality`` is a positive weight per document, by default its share of
    letters. Null and empty texts have size 0 and are never needed. A null
    source is a source of its own. Equal keys go by id, and reruns agree. A
    row without an id takes part like any other. The last document goes in if
    more than half of it fits, so each source meets its target to within half
    a document. ``carry`` is returned too, as ``carried``, with the row
    it came from, so that ids need not be unique to know what to take.
    """
    text = F.col(text_col)
    drawn = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 1) / float(2**53)
    carried = [] if carry is None else [carry.alias("carried")]
    rows = saved(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(drawn) / (letter_share(text) if quality is None else quality)).alias("key"), *carried,
    ).withColumn("slice", F.floor(F.log(F.greatest("key", F.lit(1e-300))) * SLICES)))

    order = Window.partitionBy("source").orderBy("slice")
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    totals = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, max_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    slices = slices.withColumn("before", F.sum("words").over(order) - F.col("words"))
    # One row per source: the slice in which its budget ends, and what comes before.
    rest = (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")
    budget = targets.select(F.col("source").alias("of"), "source_size", "target", epochs.alias("epochs")).select("*", rest)
    ends = slices.join(budget, F.expr("source <=> of and before < rest")).groupBy("source").agg(F.max(F.struct("slice", "before")).alias("end"))
    budget = budget.join(ends, F.expr("source <=> of"), "left").select("of", "source_size", "target", "epochs", "rest", F.col("end.slice").alias("last"), "end.before")
    placed = rows.join(F.broadcast(budget), F.expr("source <=> of"))
    ends_here = F.col("slice").eqNullSafe(F.col("last"))
    whole = placed.where(~ends_here).withColumn("drawn", F.coalesce(F.col("slice") < F.col("last"), F.lit(False)).cast("long"))
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    cut = placed.where(ends_here).withColumn("drawn", (middle < F.col("rest")).cast("long"))
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.col("drawn")).otherwise(0).cast("long")
    return whole.union(cut).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), *(["carried"] if carried else []))
