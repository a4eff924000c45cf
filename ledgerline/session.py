"""Session settings and the shared storage folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# runtime broadcast of small join sides and splitting of skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}

STORAGE_CONF = "ledgerline.storage"
AS_OF_CONF = "ledgerline.as_of"
DATABASE_CONF = "ledgerline.database"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("ledgerline")
    settings = {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **conf,
    }
    if STORAGE_CONF in settings and "spark.sql.warehouse.dir" not in settings:
        settings["spark.sql.warehouse.dir"] = settings[STORAGE_CONF].rstrip("/") + "/warehouse"
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables, logs and checkpoints of this session's jobs.

    Taken from ``ledgerline.storage``, else from the cluster's
    ``spark.checkpoint.dir``.  Only a local session with neither set gets a
    fresh temporary folder of its own; a cluster session must name one.
    """
    root = spark.conf.get(STORAGE_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint_dir = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {STORAGE_CONF} or spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(STORAGE_CONF, root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder under the storage root that no other run uses."""
    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
