"""Topics that jobs write, so that other jobs can read them like any other topic.

A topic is a folder of Parquet files in the envelope that `sources.topics` reads.  A
record's topic partition follows from its key, and its offset continues after those of
earlier micro-batches.  Offsets are counted in blocks of the records' order, so a busy
key is dealt to many tasks.  With a broker, the broker does this: write `key, value` with
Spark's Kafka sink instead.

Several jobs can write one topic.  Each numbers its own records and has every n-th
offset, so they need not know of each other and no two records share a position.

A micro-batch is complete once its next offsets are stored.  Replaying a complete one
does nothing; replaying another writes the same records at the same offsets, and readers
count equal positions once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.scans import block_scan
from shelfstream.session import run_dir
from shelfstream.sources import topics as T
from shelfstream.storage import delete_folder, stored

ENVELOPE = ("key", "value", "partition", "offset", "timestamp")
PLACE = ("_partition", "_place")         # topic partition of a row, and its number there
NEXT_DDL = "partition INT, records BIGINT"


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Compute a DataFrame of one micro-batch once, however many writes use it.

    Its rows lie in a folder that is deleted at the end, so read them only inside the block.
    """
    path = run_dir(df.sparkSession, "kept")
    try:
        yield stored(df, "kept", path)
    finally:
        delete_folder(df.sparkSession, path)


@dataclass(frozen=True)
class PublishedTopic:
    """What one job writes to the topic `{folder}/{name}.parquet`."""

    folder: str
    name: str
    writer: int = 0            # this job's number among the topic's `writers`
    writers: int = 1
    partitions: int = 12

    @property
    def path(self) -> str:
        return f"{T.table_path(self.folder, self.name)}/writer-{self.writer}"

    def _counted(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Records per topic partition up to a micro-batch; empty if that is not complete."""
        return T.read_if_present(spark, f"{self.folder}/positions/{self.name}-{self.writer}/{batch_id}", NEXT_DDL)

    def publish(self, rows: DataFrame, batch_id: int, order: list[str], block: Column,
                size: Column | None = None, records: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Append a micro-batch's records: `key`, `value`, `timestamp` and any further columns.

        `order` orders them totally, and `block` cuts that order into ranges.  Further
        columns are stored beside the envelope, like a broker's record headers.  The
        rows are read several times: pass `kept` ones, or what is cheap to derive from them.

        Numbering sorts the rows, so keep them small.  `records` makes the records of rows
        that are numbered, and passes their `PLACE` on; the rows then need only `key` and
        what it reads.  A row that gives several records says how many in `size`, and
        `records` adds 0, 1, ... to its `_place`.
        """
        spark = rows.sparkSession
        if not self._counted(spark, batch_id).isEmpty():
            return
        before = F.broadcast(self._counted(spark, batch_id - 1))            # one row for each topic partition
        keyed = (rows.withColumn("_partition", F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int"))
                 .withColumn("_size", F.lit(1) if size is None else size).withColumn("_block", block))
        placed = block_scan(keyed, ["_partition"], "_block", order, "_size", "_until").join(
            before.toDF("_partition", "_earlier"), "_partition", "left")
        placed = placed.withColumn("_place", F.coalesce("_earlier", F.lit(0)) + F.col("_until") - F.col("_size")).select(*rows.columns, *PLACE)
        placed = records(placed) if records else placed
        further = [c for c in placed.columns if c not in ENVELOPE + PLACE]
        placed.select(
            F.col("key").cast("binary"), F.col("value").cast("binary"), F.col("_partition").alias("partition"),
            (F.col("_place") * self.writers + self.writer).cast("bigint").alias("offset"), "timestamp", *further,
        ).write.mode("overwrite").parquet(f"{self.path}/{batch_id}")
        counts = keyed.groupBy(F.col("_partition").alias("partition")).agg(F.sum("_size").alias("count"))
        total = F.coalesce("records", F.lit(0)) + F.coalesce("count", F.lit(0))
        (spark.range(self.partitions).select(F.col("id").cast("int").alias("partition"))
         .join(before, "partition", "left").join(counts, "partition", "left")
         .select("partition", total.cast("bigint").alias("records")).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.folder}/positions/{self.name}-{self.writer}/{batch_id}"))

    def records(self, spark: SparkSession, further: str = "") -> DataFrame:
        """This job's records, with the further columns that are named."""
        ddl = T.ENVELOPE_DDL + (f", {further}" if further else "")
        return spark.read.schema(ddl).option("recursiveFileLookup", True).parquet(self.path)
