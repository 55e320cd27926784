"""Exact deduplication with state that never expires.

Documents arrive as a stream. Its state, kept on disk by RocksDB and keyed by
the digest of a text, holds for every text ever seen how many documents have
it, which of them stays, and where that one's content lies (its file). A later
copy therefore meets the first one however long ago it came, and a restart
goes on from the checkpoint.

A digest alone never decides: texts that meet in the state are compared byte
by byte, by grouping them on their full content. That step costs only texts
whose digest occurs more than once; equal ones combine before they are moved,
so a text with very many copies stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsense.config import run_dir
from crowdsense.llm.shared import saved
from crowdsense.llm.sketch import hit_cells, seen
from crowdsense.sources.tables import parquet_stream
from crowdsense.streaming.common import committed_versions, drain, write_version

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without it every state partition reserves megabytes on disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
LOG2_CELLS = 24


def without_space(text: Column) -> Column:
    """A text less its ASCII white space: what makes two texts the same."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _first() -> Column:
    """The document that stays: the longest original, then the smallest id."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), (-F.col("n_chars")).alias("shorter"), "doc_id", "content_file"))


def update_digests(stream: DataFrame, state: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Run everything new in ``stream`` (doc_id, text) through the keyed state
    under ``state``, and write each changed digest to ``state``/digests."""
    spark = stream.sparkSession
    rows = stream.select(
        F.col("doc_id").cast("long").alias("doc_id"), digest(without_space(F.col("text"))).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.col("_metadata.file_path").alias("content_file"),
    )
    counted = rows.groupBy("digest").agg(F.count("*").alias("group_size"), _first().alias("first"))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            counted.writeStream.outputMode("update").trigger(availableNow=True)
            .option("checkpointLocation", f"{state}/checkpoint")
            .foreachBatch(lambda batch, number: write_version(batch.withColumn("batch", F.lit(number)), f"{state}/digests", number))
            .start()
        )
        drain(query)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def known_digests(spark: SparkSession, state: str) -> DataFrame:
    """The newest entry of every digest: digest, group_size, first."""
    schema = "digest string, group_size long, first struct<unnamed:boolean,shorter:int,doc_id:long,content_file:string>, batch long"
    versions = committed_versions(spark, f"{state}/digests")
    entries = spark.read.schema(schema).parquet(*versions) if versions else spark.createDataFrame([], schema)
    newest = F.max_by(F.struct("group_size", "first"), "batch")
    return entries.groupBy("digest").agg(newest.alias("newest")).select("digest", "newest.*")


def _kept(documents: DataFrame, first: Column, group_size: Column) -> DataFrame:
    return documents.select(
        "doc_id", first["doc_id"].alias("keep_id"), group_size.alias("group_size"),
        F.col("doc_id").eqNullSafe(first["doc_id"]).alias("kept"), "digest", first["content_file"].alias("content_file"),
    )


def deduplicate(spark: SparkSession, folder: str, state: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document of a Parquet table (doc_id, text): doc_id,
    keep_id, group_size, kept, digest, and content_file of the one that stays.

    Texts are equal if they are without ASCII white space; null counts as
    empty, and empty texts are equal. The longest original stays, then the
    smallest id. Rows that share an id are documents of their own, of which
    none is told apart: all are kept or none. A row without an id stays only
    when its text has no other. ``state`` continues an earlier run; by default
    a new one is used.
    """
    state = state or run_dir(spark, "exact_dedup")
    docs = spark.read.parquet(folder)
    update_digests(parquet_stream(spark, folder), state, digest)
    groups = saved(known_digests(spark, state))

    # Compare whole contents wherever a digest was hit again.
    key = F.xxhash64("digest")
    again = groups.where("group_size > 1").select(key.alias("key"))

    def keys(batch) -> Iterator:
        yield batch["key"].to_numpy(zero_copy_only=False).view("uint64")

    bits = spark.sparkContext.broadcast(hit_cells(again, keys, LOG2_CELLS, depth=1, times=1))

    @F.pandas_udf("boolean")
    def maybe_again(key: pd.Series) -> pd.Series:
        return pd.Series(seen(bits.value, key.to_numpy().view("uint64")))

    content = without_space(F.col("text"))
    texts = docs.select(F.col("doc_id").cast("long"), content.alias("content"), digest(content).alias("digest"),
                        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.col("_metadata.file_path").alias("content_file"))
    hits = texts.where(maybe_again(key))
    contents = saved(
        hits.groupBy("digest", "content").agg(F.count("*").alias("group_size"), _first().alias("first"))
        .withColumn("content_key", F.sha2(F.col("content").cast("binary"), 512)).drop("content")
    )
    differ = contents.groupBy("digest").count().where("count > 1").select("digest")
    documents = texts.select("doc_id", "digest").join(groups, "digest")
    if differ.isEmpty():
        return _kept(documents, F.col("first"), F.col("group_size"))
    own = contents.join(differ, "digest").select("digest", "content_key", F.col("group_size").alias("own_size"), F.col("first").alias("own_first"))
    split = hits.join(differ, "digest").select("doc_id", "digest", F.sha2(F.col("content").cast("binary"), 512).alias("content_key"))
    split = split.join(own, ["digest", "content_key"]).select("doc_id", "digest", "own_size", "own_first").distinct()

    documents = documents.join(split, ["doc_id", "digest"], "left")
    return _kept(documents, F.coalesce("own_first", "first"), F.coalesce("own_size", "group_size"))
