"""Session settings and shared storage locations.

`build_session` gives a session with the settings the jobs are tuned for
(UTC, adaptive execution with skew-join splitting, no web UI).  Jobs change
no settings, except that decoders turn on the JSON option described in
`keep_last_duplicate_keys`.

`work_dir` resolves the folder for checkpoints and materialized tables.  It is
read from the session (`spark.checkpoint.dir` or the context's checkpoint
folder).  Only a local-mode session without one gets a fresh temporary folder;
a cluster session without a shared folder is an error, since a machine-local
folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Record decoding is CPU-heavy per shuffled byte: let small shuffles spread
    # over every core; large ones still coalesce to the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shelfstream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and tables, taken from the session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can reach")
        root = tempfile.mkdtemp(prefix="shelfstream-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return f"{work_dir(spark).rstrip('/')}/{label}/{uuid.uuid4().hex}"


DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def keep_last_duplicate_keys(spark: SparkSession) -> None:
    """Make JSON parsing keep the last value of a repeated key.

    Spark's JSON-to-variant parser rejects repeated keys unless this option is
    on, and it reads the option whenever a plan is analyzed, including when a
    plan is re-analyzed as one side of a later join.  The option therefore
    stays on for the session once a decoder has run; it changes nothing but
    the handling of repeated keys.
    """
    if spark.conf.get(DUPLICATE_KEYS_CONF, "false") != "true":
        spark.conf.set(DUPLICATE_KEYS_CONF, "true")
