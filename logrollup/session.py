"""Session settings and shared storage locations.

Every job reads its tables from a folder that holds one Parquet dataset per
log table (``<folder>/<table>.parquet``) and writes derived views, quarantine
tables and streaming checkpoints below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never below a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: log times are UTC and windows are epoch aligned.

    JSON messages may repeat a key, which Spark's variant type otherwise refuses.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one stored log table; the Parquet footer carries its declared types."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, table))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is taken from ``spark.checkpoint.dir``. A local session without one gets
    a fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="logrollup-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/logrollup/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str, base: str) -> str:
    """A fixed location below the shared folder for what is kept of the source folder ``base``."""
    source = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/logrollup/{name}/{source}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Scan splits target ``partition_bytes`` each, so a task's share fits in
    executor memory. Shuffles run after map-side partial aggregation, which
    shrinks the data, so they start with at most three waves of the cores
    (never more partitions than the input would fill, never fewer than two
    waves): more would multiply shuffle blocks (map tasks times reducers)
    without adding parallelism. Adaptive execution coalesces small
    partitions and splits skewed joins at runtime.
    """
    splits = -(-input_bytes // partition_bytes)
    partitions = max(2 * cores, min(3 * cores, splits))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
