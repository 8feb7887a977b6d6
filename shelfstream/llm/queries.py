"""Jobs over whole corpus tables: each runs one operator and returns a digest of its result.

A job takes a session and a folder that holds the tables as `{folder}/{table}.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm import decontamination, embedding_groups, line_dedup, nearest_vectors, ngram_join, packing, periodic_runs, pitman_yor, repeated_bytes, token_files, toxicity, whitening
from shelfstream.session import run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies inside passages of the benchmark, and of which items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, sf_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("found.matches", lambda m: m["item_id"])))
    items = F.filter(items, lambda i: i.isNotNull())
    return found.select(
        "row.doc_id", "found.n_words", decontamination.words_hit().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(_table(spark, sf_dir, "documents"))
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def token_files_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and read back each document's ids."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of each document under links between documents that share most of their 4-word n-grams."""
    found = ngram_join.link_documents(_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with nearly the same direction; one of each group is kept."""
    found = embedding_groups.link_embeddings(_table(spark, sf_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten embeddings nearest to each hundredth one."""
    found = nearest_vectors.find_nearest(_table(spark, sf_dir, "embeddings"), F.col("id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by checksum, is held out of the training."""
    rest = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    found = toxicity.score_toxicity(_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                    _table(spark, sf_dir, "labels").where(rest() != 1))
    return found.select("row.doc_id", "score").select(
        "doc_id", F.coalesce(rest() == 1, F.lit(False)).alias("held_out"), "score", toxicity.is_toxic().cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the runs of lines that an earlier document holds, and where those came from."""
    found = line_dedup.remove_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("runs", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), lambda s, r: F.struct(
        F.greatest(s["upto"], r["stop"]).alias("upto"),
        (s["n"] + F.greatest(r["stop"] - F.greatest(s["upto"], r["start"]), F.lit(0))).alias("n")), lambda s: s["n"])
    return found.select("row.doc_id", F.col("lines").alias("n_lines"), removed.cast("bigint").alias("n_removed"),
                        F.array_sort(F.array_distinct(F.transform("runs", lambda r: r["source"]))).alias("source_ids"), "text")


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier ones hold."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.col("sha256").alias("kept_sha256"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids, by checksum, is held out of the training."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    found = pitman_yor.score_texts(_table(spark, sf_dir, "documents"), ~held_out())
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def periodic_runs_found(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs of words, its longest one, and what is left with the repeats removed."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    runs = F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(runs, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """The leading whitened components of embeddings of whole numbers, a row for each."""
    found = whitening.whiten(vectors)
    return found.select("*", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), "n", "deviation",
        F.col("col.whitened"), F.col("col.explained"), "identity_error")
