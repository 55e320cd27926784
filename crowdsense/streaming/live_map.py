"""The live map: points stream into a date-partitioned store, and every
refresh recomputes the trailing-window heat map and drone list from the
dates in range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from crowdsense.config import LOOKBACK_SECONDS, REFRESH_EVERY
from crowdsense.operators.heatmap import heat_map
from crowdsense.operators.points import POINT_COLUMNS, latest_state, recent_points, status_board
from crowdsense.schemas import POINT
from crowdsense.streaming.common import find_version, latest_version, newest_versions, path_exists, version_number, with_trigger, write_version


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def refresh_live_map(
    spark: SparkSession, store: str, out: str, as_of: dt.datetime, version: int,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> None:
    """One refresh, as a batch run: the heat map cells and the drone list at
    ``as_of`` over the trailing window, written as version ``version`` of the
    ``cells`` and ``board`` tables. Only the store's dates in range are read."""
    recent = recent_points(_read_store(spark, store), as_of, lookback_seconds)
    write_version(heat_map(recent), f"{out}/cells", version)
    write_version(status_board(latest_state(recent)), f"{out}/board", version)


def _read_store(spark: SparkSession, store: str) -> DataFrame:
    """The live points store; empty before the first load, and while that runs."""
    schema = StructType([*POINT.fields, StructField("date", DateType())])
    return spark.read.schema(schema).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], schema)


def stream_live_map(
    spark: SparkSession,
    points: DataFrame,
    store: str,
    out: str,
    checkpoint: str,
    clock: Callable[[], dt.datetime] = utc_now,
    every: str | None = REFRESH_EVERY,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> list[StreamingQuery]:
    """Refresh the live map every ``every`` while points stream in.

    The loader appends each micro-batch of points to ``store`` (partitioned by
    date; readers settle repeated writes, so a replayed batch is harmless).
    The refresher is driven by a rate source, so it ticks even when no point
    arrives; at each tick it takes ``as_of`` from ``clock`` and replaces the
    previous refresh by a new version named after its batch id. With
    ``every=None`` the loader drains the input and one refresh follows.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(*POINT_COLUMNS).withColumn("date", F.to_date("time"))
            .write.mode("append").partitionBy("date").parquet(store)
        )

    loader = points.writeStream.foreachBatch(load).option("checkpointLocation", f"{checkpoint}/load")
    if every is None:
        loader.trigger(availableNow=True).start().awaitTermination()
        done = latest_version(spark, f"{out}/cells")
        version = version_number(done) + 1 if done else 0
        refresh_live_map(spark, store, out, clock(), version, lookback_seconds)
        return []

    def tick(batch: DataFrame, batch_id: int) -> None:
        refresh_live_map(spark, store, out, clock(), batch_id, lookback_seconds)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    refresher = ticks.writeStream.foreachBatch(tick).option("checkpointLocation", f"{checkpoint}/refresh")
    return [with_trigger(loader, every).start(), with_trigger(refresher, every).start()]


def read_live_map(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The newest complete refresh: (cells, board), both of the same version."""
    for cells in newest_versions(spark, f"{out}/cells"):
        board = find_version(spark, f"{out}/board", version_number(cells))
        if board:
            return spark.read.parquet(cells), spark.read.parquet(board)
    raise FileNotFoundError(f"no complete refresh under {out}")
