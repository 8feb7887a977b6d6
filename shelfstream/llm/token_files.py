"""Token ids of a corpus as compressed binary files in document order.

`write_token_files` orders documents by id over ranges, tokenizes each range
where it lies, counts every token id once for the shared frequency table, and
writes each range as a file of independently decodable blocks (`ans`).
`read_token_files` decodes them in parallel.

Layout of the folder: `frequencies/` holds the count of each token id as
Parquet, `blocks/range=N/` the binary files; N ascends with document ids.  Each
block is followed by one line feed.

Defined results: a null or empty text has the end id alone; documents without
an id come first; repeated rows are written each, side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm import ans
from shelfstream.llm import text as W
from shelfstream.llm import tokens as T
from shelfstream.session import run_dir
from shelfstream.storage import delete_folder

END_ID = 2
BLOCK_IDS = 1_000_000
BLOCKS_PER_FILE = 64
SEGMENTS = ("range int, segment int, before bigint, doc_ids array<bigint>, sizes array<bigint>, ids binary, "
            "seen array<int>, counts array<int>")


def _width(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<i4"


def _tokenized_ranges(docs: DataFrame, id_col: str, text_col: str, tokenizer: str | None, end_id: int) -> DataFrame:
    """Runs of documents in ascending id order with their ids; `before` counts from the start of the range."""
    sent = T.send_tokenizer(docs.sparkSession, tokenizer)
    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, segment, before = T.text_encoder(sent), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(1)):
                ids, sizes = T.with_end(*encoder.encode(text), end_id)
                counts = np.bincount(ids)
                seen = np.flatnonzero(counts)
                one = lambda x, kind: W.lists(pa.array(x, kind), np.array([len(x)]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([number], pa.int32()), pa.array([segment], pa.int32()), pa.array([before]),
                    one(piece.column(0), pa.int64()), one(sizes, pa.int64()),
                    pa.array([ids.astype(_width(len(counts))).tobytes()], pa.binary()),
                    one(seen, pa.int32()), one(counts[seen], pa.int32())],
                    ["range", "segment", "before", "doc_ids", "sizes", "ids", "seen", "counts"])
                segment, before = segment + 1, before + len(ids)

    return ordered.mapInArrow(run, SEGMENTS)


def _frequencies(table: DataFrame) -> ans.Frequencies:
    """The shared table; it has at most one row for each id of the vocabulary."""
    rows = table.toPandas()
    return ans.Frequencies(rows["id"].to_numpy(), rows["count"].to_numpy())


def write_token_files(docs: DataFrame, folder: str, *, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of all documents to `folder`, a new folder on a shared file system."""
    spark = docs.sparkSession
    staging = run_dir(spark, "token-ranges")
    _tokenized_ranges(docs, id_col, text_col, tokenizer, end_id).write.option("compression", "zstd").parquet(staging)
    segments = spark.read.schema(SEGMENTS).parquet(staging)
    pairs = segments.select(F.explode(F.arrays_zip("seen", "counts")).alias("p"))
    pairs.groupBy(F.col("p.seen").alias("id")).agg(F.sum("p.counts").alias("count")).coalesce(1).write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{folder}/frequencies")))
    sizes = segments.groupBy("range").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    starts, total = {}, 0
    for number, n in sorted(map(tuple, sizes.collect())):     # one row for each task that wrote a range
        starts[number], total = total, total + n

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                number, before, doc_ids, sizes, ids = (batch.column(k)[row] for k in range(5))
                sizes, data = sizes.values.to_numpy(), ids.as_buffer()
                ids = np.frombuffer(data, "<u2" if data.size == 2 * sizes.sum() else "<i4").astype(np.int32)
                known = doc_ids.values.is_valid().to_numpy(zero_copy_only=False)
                doc_ids = doc_ids.values.fill_null(0).to_numpy()
                ends = np.cumsum(sizes)
                at = 0
                while at < len(sizes):                        # whole documents, BLOCK_IDS ids or one longer document
                    begin = int(ends[at] - sizes[at])
                    to = max(int(np.searchsorted(ends, begin + BLOCK_IDS, side="right")), at + 1)
                    first = starts[number.as_py()] + before.as_py() + begin
                    block = ans.Block(first, doc_ids[at:to], known[at:to], sizes[at:to], ids[begin:ends[to - 1]])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number.as_py()], pa.int32()), pa.array([first]),
                        pa.array([ans.write_block(block, table.value)], pa.binary())], ["range", "first", "block"])
                    at = to

    blocks = segments.select("range", "before", "doc_ids", "sizes", "ids").mapInArrow(
        encode, "range int, first bigint, block binary")
    # The text writer writes a string's bytes as they are.
    (blocks.sortWithinPartitions("range", "first").select("range", F.col("block").cast("string"))
     .write.partitionBy("range").option("maxRecordsPerFile", BLOCKS_PER_FILE).text(f"{folder}/blocks"))
    delete_folder(spark, staging)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's `doc_id`, `start` (ids of all documents before it) and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, the end id included.
    """
    table = spark.sparkContext.broadcast(_frequencies(spark.read.parquet(f"{folder}/frequencies")))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*")
             .schema("path string, modificationTime timestamp, length bigint, content binary").load(f"{folder}/blocks"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = memoryview(content.as_buffer())
                while len(data):
                    block = ans.read_block(data, table.value)
                    data = data[ans.HEADER.unpack_from(data)[1] + 1:]
                    ends = np.cumsum(block.sizes)
                    ids = pa.Array.from_buffers(pa.binary(), len(ends), [
                        None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(block.ids.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(block.doc_ids, mask=block.known == 0), pa.array(ends - block.sizes + block.before), ids],
                        ["doc_id", "start", "ids"])

    return files.select("content").mapInArrow(decode, "doc_id bigint, start bigint, ids binary")
