"""Session settings and the shared storage location of a run.

Jobs never pick a machine-local folder on their own: the root for written tables is the
shared folder that the cluster names in ``spark.checkpoint.dir``.  A deployment can point
tables elsewhere with ``spark.ledgerflow.warehouse.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.ledgerflow.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock, ANSI semantics, adaptive execution with
# skew-join splitting, and dynamic partition overwrite so a retried batch replaces only its
# own partitions.  A table is broadcast only up to 1 MB: a load joins well over a hundred times, and
# the driver gathers every broadcast table, so larger ones are shuffled between executors instead.
# Spark guesses a table's size from its files, where columns of keys and dates take a small part of
# the room that their rows take; so that guess is multiplied.
SESSION_DEFAULTS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.sources.fileCompressionFactor": "32",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings of SESSION_DEFAULTS to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an already running session stay as they are
            pass


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs of this session."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None) or \
        spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not checkpoint:
        raise RuntimeError(
            f"Neither {WAREHOUSE_CONF} nor {CHECKPOINT_CONF} is set; "
            "name a shared folder for written tables.")
    return checkpoint.rstrip("/") + "/ledgerflow"


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
