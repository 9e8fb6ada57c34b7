"""Result sinks: console lines, the key/value store and result tables.

The store is reached through a small client interface. ``RedisStore`` talks to
a Redis server with ``SET`` from the executors; ``TableStore`` keeps the same
content as a Parquet table in a shared folder, for runs without a server and
for tests. Both only ever receive the latest value per key of a batch of
results, so a write never replaces a newer window's value with an older one
from the same batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwindow.functions.text import console_line
from tickwindow.operators.latest import latest_values, upsert


def print_lines(results: DataFrame) -> None:
    """Print every result as ``(key,value)`` on the executors' standard output."""
    def emit(rows):
        import sys

        for row in rows:
            print(row[0])
        sys.stdout.flush()

    results.select(console_line(F.col("key"), F.col("value").cast("string")).alias("line")) \
        .foreachPartition(emit)


class TableStore:
    """Key/value store kept as a Parquet table of versions under ``path``.

    Every write adds one version holding the whole content; readers take the
    highest version. The store owns its folder: writing the same version again
    (a replayed batch) replaces only that version's own folder, so replays are
    harmless and nothing else is touched.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:  # no version written yet
            return None

    def current_version(self) -> int:
        versions = self._versions()
        if versions is None:
            return -1
        top = versions.agg(F.max("version")).first()[0]
        return -1 if top is None else int(top)

    def read(self, before: int | None = None) -> DataFrame:
        """Current content, or the content as it was before version ``before``."""
        versions = self._versions()
        if versions is not None and before is not None:
            versions = versions.where(F.col("version") < before)
        if versions is None:
            return self.spark.createDataFrame([], "key string, value string")
        top = versions.agg(F.max("version").alias("v"))
        return versions.join(top, versions["version"] == top["v"]).select("key", "value")

    def _write(self, content: DataFrame, version: int) -> None:
        # Each version is its own folder; the versions being read are listed before it appears.
        content.select("key", "value").write.mode("overwrite").parquet(f"{self.path}/version={version}")

    def load(self, content: DataFrame) -> None:
        """Start the store from existing content."""
        self._write(content, 0)

    def set_values(self, updates: DataFrame, version: int | None = None) -> None:
        """``SET`` every ``key, value`` of ``updates``; other keys keep their values.

        ``version`` names the write, for example a micro-batch id, so that a
        replayed write replaces itself instead of stacking up.
        """
        version = max(self.current_version() + 1 if version is None else version, 1)
        self._write(upsert(self.read(before=version), updates), version)

    def set_in_order(self, writes: DataFrame, version: int) -> None:
        """``SET`` every row of ``writes`` (``key, write_no, value``) in the order of ``write_no``."""
        self.set_values(latest_values(writes, ("write_no",)), version)


def redis_client(host: str, port: int):
    import redis  # optional dependency, needed only on executors that write

    return redis.Redis(host=host, port=port)


class RedisStore:
    """Key/value store on a Redis server; values are written with ``SET`` from the executors.

    ``connect`` makes the client from ``host`` and ``port``; by default it is the ``redis`` package's.
    """

    def __init__(self, host: str = "127.0.0.1", port: int = 6379, connect: Callable | None = None):
        self.host = host
        self.port = port
        self.connect = connect or redis_client

    def set_values(self, updates: DataFrame, version: int | None = None) -> None:
        host, port, connect = self.host, self.port, self.connect

        def write(rows):
            pipe = connect(host=host, port=port).pipeline()
            for row in rows:
                pipe.set(row["key"], row["value"])
            pipe.execute()

        updates.select("key", F.col("value").cast("string").alias("value")).foreachPartition(write)

    def set_in_order(self, writes: DataFrame, version: int | None = None) -> None:
        """``SET`` every row of ``writes`` (``key, write_no, value``); those of one key in the order of ``write_no``."""
        self.set_values(writes.repartition("key").sortWithinPartitions("key", "write_no"), version)


class WriteLog:
    """``foreachBatch`` handler that sets every window's result in the store, not only the newest, and logs each write.

    The writes of a key are numbered from 1 in the order of their windows, on across micro-batches: a stream
    emits windows as they close, so later batches hold later windows. The log owns ``path``. A replayed micro-batch
    takes the same numbers again and replaces its own ``batch=<id>`` folder.
    """

    def __init__(self, path: str, store):
        self.path = path.rstrip("/")
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            earlier = spark.read.parquet(self.path).where(F.col("batch") < batch_id)
        except AnalysisException:  # nothing written yet
            earlier = spark.createDataFrame([], "key string, write_no long")
        last = earlier.groupBy("key").agg(F.max("write_no").alias("last"))
        place = F.row_number().over(Window.partitionBy("key").orderBy("window_end"))  # the windows that closed in one batch
        writes = (batch.join(last, "key", "left")
                  .select("key", (F.coalesce("last", F.lit(0)) + place).cast("long").alias("write_no"), "window_end", "value"))
        folder = f"{self.path}/batch={batch_id}"
        writes.write.mode("overwrite").parquet(folder)
        written = spark.read.parquet(folder)
        if not written.isEmpty():
            self.store.set_in_order(written, version=batch_id + 1)


def write_latest(store, results: DataFrame, version: int | None = None) -> None:
    """Set each key of ``results`` to the value of its latest-ending window."""
    store.set_values(latest_values(results), version)
