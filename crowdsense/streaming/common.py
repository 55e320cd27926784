"""Helpers shared by the streaming jobs: triggers, and versioned tables that
``foreachBatch`` writers add to and may safely repeat.

A version is a folder named after its batch id and attempt; it counts once
Spark's ``_SUCCESS`` marker is in it. A batch whose version is already complete
is not written again, and an interrupted attempt is simply never read, so
nothing is ever overwritten or deleted.

Versions lie under ``_versions``, which Spark's readers skip, so that whoever
reads the table's folder itself never gets superseded rows. The twelve digits
of a batch id make four levels of folders; the newest version is found from the
top, listing at most a thousand names a level, however many came before."""

from __future__ import annotations

import uuid

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

VERSIONS = "_versions"

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available-now"`` drains what is there and stops; any
    other text is a processing-time interval such as ``"60 seconds"``."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def settle_copies(rows: DataFrame, settle: bool) -> DataFrame:
    """Drop every later copy of a message (equal seq), however far apart
    copies arrive, for replays of exported topics that hold a message more
    than once.

    The state is one seq per message, never expires, and belongs on disk: start
    the query with ``start_stream``. Kafka never repeats an offset, so live
    topics need no settling.
    """
    return rows.dropDuplicates(["seq"]) if settle else rows


def start_stream(spark: SparkSession, writer: DataStreamWriter, trigger: str | None) -> StreamingQuery:
    """Start a query whose state, if it has any, is kept on disk by RocksDB. A
    query takes its settings when it starts; the session's are put back."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        return with_trigger(writer, trigger).start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _number_folder(table: str, batch_id: int) -> str:
    digits = f"{batch_id:012d}"
    return "/".join([table.rstrip("/"), VERSIONS, *(digits[i:i + 3] for i in range(0, 12, 3))])


def version_path(table: str, batch_id: int) -> str:
    """A fresh attempt folder for version ``batch_id`` of ``table``."""
    return f"{_number_folder(table, batch_id)}/attempt-{uuid.uuid4().hex[:12]}"


def version_number(path: str) -> int:
    """The batch id of a version's path."""
    return int("".join(path.rstrip("/").split("/")[-5:-1]))


def write_version(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write version ``batch_id`` of a table, unless a complete one exists:
    a replayed batch then leaves the table as it was."""
    if find_version(df.sparkSession, table, batch_id) is None:
        df.write.mode("errorifexists").format(fmt).save(version_path(table, batch_id))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    hpath, fs = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def find_version(spark: SparkSession, table: str, batch_id: int) -> str | None:
    """The first complete attempt at version ``batch_id``, if there is one."""
    folder = _number_folder(table, batch_id)
    attempts = (f"{folder}/{name}" for name in _names(spark, folder))
    return next((path for path in attempts if path_exists(spark, f"{path}/_SUCCESS")), None)


def newest_versions(spark: SparkSession, table: str) -> Iterator[str]:
    """Complete versions of ``table``, newest first, looked up one by one."""

    def numbers(folder: str, digits: str = "") -> Iterator[int]:
        if len(digits) == 12:
            yield int(digits)
            return
        for name in reversed(_names(spark, folder)):
            yield from numbers(f"{folder}/{name}", digits + name)

    found = (find_version(spark, table, number) for number in numbers(f"{table.rstrip('/')}/{VERSIONS}"))
    return (path for path in found if path)


def latest_version(spark: SparkSession, table: str) -> str | None:
    return next(newest_versions(spark, table), None)


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """All complete versions of ``table``, oldest first, for tables of which
    each version is a part."""
    return list(newest_versions(spark, table))[::-1]


def read_latest(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a versioned table."""
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table}")
    return spark.read.format(fmt).load(path)
