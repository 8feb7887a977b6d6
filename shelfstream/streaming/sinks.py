"""Restart-safe keyed tables written from streaming micro-batches.

Parquet has no upsert, so a keyed table is a folder of batch folders,
`{path}/batch={id}`.  Each micro-batch writes its rows into its own folder
with overwrite, so a batch replayed after a failure replaces its earlier,
possibly partial, output and changes nothing.  Readers take the latest row
per key, by the table's order columns and then by batch id.  A row can mark
its key deleted.

With `snapshot_every = k`, every k-th batch also writes the table's latest
rows so far to `{path}.snapshots/upto={id}`; a reader of the state before a
later batch takes the newest such snapshot plus the batches after it, so
micro-batch reads stay bounded as a stream runs on.  A snapshot is written by
the batch it follows, so a replayed batch rewrites it and nothing is deleted.

A table can also be partitioned by the UTC day of one of its time columns
(`day_of`); readers that pass a predicate on `day` then read only those days'
folders, which keeps a micro-batch's reads proportional to the days it
touches rather than to all history.

The tables double as file-backed topics: a topic of records keyed by their
source position is a keyed table whose readers see each record once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstream.sources.topics import empty_table

BATCH_COL = "batch"
DAY_COL = "day"
DAY_MS = 86_400_000


def utc_day(col: Column) -> Column:
    """Number of the UTC day since 1970 of an epoch-millisecond column; defined for any 64-bit time."""
    return F.floor(col / F.lit(DAY_MS)).cast("bigint")


@dataclass(frozen=True)
class KeyedTable:
    path: str
    schema: str                       # DDL of the stored columns (without `batch`)
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()       # columns deciding the latest row before the batch id
    deleted: str | None = None        # boolean column marking a deleted key
    day_of: str | None = None         # epoch-ms or timestamp column giving the `day` partition;
                                      # a key's rows must all fall on one day
    snapshot_every: int | None = None  # write the latest rows after every k-th batch

    def _ddl(self, batch_col: bool = True) -> str:
        return (self.schema + (f", {BATCH_COL} BIGINT" if batch_col else "")
                + (f", {DAY_COL} BIGINT" if self.day_of else ""))

    def _snapshot_before(self, before_batch: int | None) -> int | None:
        """Id of the newest snapshot covering only batches before `before_batch`."""
        if not self.snapshot_every or before_batch is None:
            return None
        upto = (before_batch // self.snapshot_every) * self.snapshot_every - 1
        return upto if upto >= 0 else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows; a replay of the batch overwrites them."""
        self._write(df, f"{self.path}/{BATCH_COL}={batch_id}")
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            spark = df.sparkSession
            # Batches up to this one, starting from the previous snapshot.
            rows = self.rows(spark, before_batch=batch_id + 1, snapshot=self._snapshot_before(batch_id))
            snapshot = self._latest_rows(rows)
            self._write(snapshot, f"{self.path}.snapshots/upto={batch_id}", keep_batch=True)

    def _write(self, df: DataFrame, folder: str, keep_batch: bool = False) -> None:
        stored = T.StructType.fromDDL(self.schema)
        out = df.select(*stored.fieldNames(), *([BATCH_COL] if keep_batch else []))
        if self.day_of:
            c = F.col(self.day_of)
            if isinstance(stored[self.day_of].dataType, T.TimestampType):
                c = F.unix_millis(c)
            out.withColumn(DAY_COL, utc_day(c)).write.mode("overwrite").partitionBy(DAY_COL).parquet(folder)
        else:
            out.write.mode("overwrite").parquet(folder)

    def rows(self, spark: SparkSession, before_batch: int | None = None,
             where: Column | None = None, snapshot: int | None | str = "newest") -> DataFrame:
        """Stored rows with their `batch` (and `day`); only batches before `before_batch` if given.

        `where` is applied at the scan, so a predicate on `day` or `batch`
        skips whole folders.  Rows come from the newest snapshot taken before
        `before_batch` (or the given `snapshot` id) plus the batches after it.
        Nothing precedes the first batch; at any other time a missing table is
        an error, never an empty one.
        """
        ddl = self._ddl()
        if before_batch == 0:
            df = empty_table(spark, ddl)
        else:
            df = spark.read.schema(ddl).parquet(self.path)
        if before_batch is not None:
            df = df.where(F.col(BATCH_COL) < F.lit(before_batch))
        upto = self._snapshot_before(before_batch) if snapshot == "newest" else snapshot
        if upto is not None:
            snapshot = spark.read.schema(ddl).parquet(f"{self.path}.snapshots/upto={upto}")
            df = snapshot.unionByName(df.where(F.col(BATCH_COL) > F.lit(upto)))
        if where is not None:
            df = df.where(where)
        return df

    def _latest_rows(self, df: DataFrame) -> DataFrame:
        """The latest stored row per key, with its `batch` (and `day`), deletions kept."""
        values = [c for c in df.columns if c not in self.keys]
        order = F.struct(*[F.col(c) for c in self.order], F.col(BATCH_COL))
        return (df.groupBy(*self.keys).agg(F.max_by(F.struct(*values), order).alias("_r"))
                .select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in values]))

    def latest(self, spark: SparkSession, before_batch: int | None = None,
               where: Column | None = None) -> DataFrame:
        """One row per key: the latest by `order`, then batch; deleted keys left out."""
        out = self._latest_rows(self.rows(spark, before_batch, where))
        out = out.drop(BATCH_COL, DAY_COL) if self.day_of else out.drop(BATCH_COL)
        if self.deleted:
            out = out.where(~F.col(self.deleted)).drop(self.deleted)
        return out


def run_available_now(stream_writer, checkpoint: str, trigger: str | None = None):
    """Start a query on `checkpoint`; with no `trigger`, process what is available and stop.

    `trigger` is a processing-time interval such as "1 second" for a
    continuously running query, which is returned without waiting.
    """
    w = stream_writer.option("checkpointLocation", checkpoint)
    if trigger:
        return w.trigger(processingTime=trigger).start()
    query = w.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
