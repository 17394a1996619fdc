"""Tables fed by ``foreachBatch`` and read back as their current rows."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from vatio.sinks import files

BATCHES, SNAPSHOTS = "batches", "snapshots"
COMPACT_EVERY = 20  # micro-batches from one snapshot to the next


class Changelog:
    """A table that grows by one folder for each micro-batch; a later row takes the place of an earlier one.

    Of the rows with equal ``keys`` the one with the greatest ``order`` is
    current; with ``whole_groups`` all rows that share the greatest order are.
    After every ``COMPACT_EVERY`` batches the current rows are also written as
    a snapshot. Readers take the newest snapshot and the batches after it, so
    a read costs the table's size and not its history. Older folders aren't
    read again and may be removed once no reader uses them.

    With ``by_day`` the folders are partitioned by the column ``day``.
    """

    def __init__(self, path: str, schema: T.StructType | str, keys: Sequence[str], order: Sequence[str] = ("batch",),
                 whole_groups: bool = False, by_day: bool = False):
        self.path = path.rstrip("/")
        fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = fields.names
        self.schema = T.StructType([*fields, T.StructField("batch", T.LongType())])
        self.keys, self.order, self.whole_groups, self.by_day = keys, order, whole_groups, by_day

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch; a batch that was already added is left as it is."""
        self._put(df.select(*self.columns), BATCHES, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self._put(self.read(df.sparkSession, before=batch_id + 1), SNAPSHOTS, batch_id)

    def _put(self, df: DataFrame, kind: str, batch_id: int) -> None:
        spark, target = df.sparkSession, f"{self.path}/{kind}/batch={batch_id:012d}"
        if files.path_exists(spark, target):
            return
        staging = f"{self.path}/{kind}/.staging-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        if self.by_day:  # few files for each day, however many rows it has
            df.hint("rebalance", "day").write.partitionBy("day").parquet(staging)
        else:
            df.write.parquet(staging)
        files.rename(spark, staging, target)

    def days(self, spark: SparkSession, batch_id: int) -> list[str]:
        """The days that one micro-batch has rows of, as its folder names tell (``by_day`` only)."""
        names = files.list_names(spark, f"{self.path}/{BATCHES}/batch={batch_id:012d}")
        return [name.removeprefix("day=") for name in names if name.startswith("day=")]

    def read(self, spark: SparkSession, days: list[str] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of some days only or as they were before a batch."""
        def folders(kind: str) -> list[str]:
            names = [n for n in files.list_names(spark, f"{self.path}/{kind}") if n.startswith("batch=")]
            return [n for n in names if before is None or int(n.removeprefix("batch=")) < before]

        snapshot = folders(SNAPSHOTS)[-1:]
        later = [n for n in folders(BATCHES) if not snapshot or n > snapshot[0]]
        rows = spark.createDataFrame([], self.schema)
        for kind, names in ((SNAPSHOTS, snapshot), (BATCHES, later)):
            if names:
                base = f"{self.path}/{kind}"
                found = spark.read.schema(self.schema).option("basePath", base).parquet(*[f"{base}/{n}" for n in names])
                rows = rows.unionByName(found)
        if days is not None:
            rows = rows.where(F.col("day").isin([dt.date.fromisoformat(day) for day in days]))
        newest = Window.partitionBy(*self.keys).orderBy(*[F.col(c).desc() for c in self.order])
        place = F.rank() if self.whole_groups else F.row_number()
        return rows.withColumn("_place", place.over(newest)).where("_place = 1").select(*self.columns)


def run_available(stream: DataFrame, write, checkpoint: str) -> None:
    """Hand everything available now to ``write(batch, batch_id)`` in micro-batches and wait for it to finish."""
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
