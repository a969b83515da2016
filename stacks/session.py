"""Session settings the jobs rely on, and the shared checkpoint folder.

The jobs read timestamps without zone and convert them to local dates
explicitly, so the session zone is pinned to UTC to keep every
string-to-time cast independent of the machine.  Adaptive execution is
left on so that join strategies, skewed partitions and shuffle partition
counts are re-planned from real sizes at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stacks", extra: dict[str, str] | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Where the session names none, a folder below the warehouse directory is
    used, which a cluster keeps on shared storage; it is registered as the
    context's checkpoint folder so ``DataFrame.checkpoint`` writes there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Keep the checkpoint folder the session names; only where it names none, use ``folder``."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_root(spark)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where one costly intermediate (parsed commands) feeds many
    branches of a plan: it is computed once, later stages read it back, and
    a lost executor recomputes nothing before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
