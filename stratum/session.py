"""Session helpers: a configured SparkSession and shared storage locations."""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every job in this package relies on.  Adaptive execution re-plans
# joins at runtime (broadcast when a side turns out small, split skewed
# partitions), and a fixed UTC zone keeps date arithmetic reproducible.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Compressed bytes of the delivered tables per shuffle partition: a few hundred thousand sales lines.
DELIVERED_BYTES_PER_TASK = 4 << 20
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(32 << 20),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stratum", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Settings sized to the data: input splits and shuffle partitions of about
    ``target_partition_bytes`` each (never fewer than three tasks per core), so
    partitions fit executor memory; adaptive execution then coalesces small
    partitions and splits skewed ones."""
    partitions = max(cores * 3, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """A session of the same application, with the settings of ``spark``, whose tasks don't grow with the input.

    Sales lines compress well, so a task of Spark's usual size would sort or group
    millions of them, and a fixed number of shuffle partitions would give each more as
    tables grow.
    """
    sized = spark.newSession()
    known = sized.conf.getAll
    settings = {key: value for key, value in spark.conf.getAll.items() if known.get(key) != value and spark.conf.isModifiable(key)}
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes // DELIVERED_BYTES_PER_TASK))
    settings |= SMALL_TASKS | {"spark.sql.shuffle.partitions": str(partitions)}
    for key, value in settings.items():
        sized.conf.set(key, value)
    return sized


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def warehouse_dir(spark: SparkSession) -> str:
    """The session's shared warehouse folder (``spark.sql.warehouse.dir``)."""
    return _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir`` (or a directory already set on
    the context).  Only when neither is set, as in local tests, a folder under
    the warehouse directory is set on the context; executors on other machines
    couldn't read it if it were on a local disk, so a cluster must name one then.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_slash(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") and warehouse_dir(spark).startswith("file:"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = f"{warehouse_dir(spark)}/_stratum_checkpoints"
    sc.setCheckpointDir(configured)
    return _strip_slash(sc.getCheckpointDir() or configured)


def stage_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint directory for one staged result."""
    return f"{checkpoint_dir(spark)}/stage-{purpose}-{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to Python workers.

    Modules that hand pandas functions to ``mapInPandas`` or ``applyInPandas``
    call this, so the functions run on executors where this package is not
    installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
