"""Session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC wall clock for all time arithmetic and
# adaptive execution so that joins against small sides become broadcasts only
# after their runtime size is known, and skewed shuffle partitions get split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

# Partitions that small intermediate results are gathered in, unless there are more cores.
FEW_PARTITIONS = 16


def build_session(master: str | None = None, app_name: str = "thermograph",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below this folder, so
    it must be visible to every executor and is read from the session.  Only a
    single-machine ``local`` session without the setting gets a private
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared "
                               "by all executors")
        root = tempfile.mkdtemp(prefix="thermograph-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def gather(df: DataFrame) -> DataFrame:
    """``df`` in a few partitions per core at most.

    For totals and the like, which are so few that starting a task for every
    shuffle partition would take longer than the work itself.
    """
    return df.coalesce(max(FEW_PARTITIONS, df.sparkSession.sparkContext.defaultParallelism))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a frame reading it back.

    Used where a plan is reused several times or grows with every loop pass;
    unlike caching, the stored rows survive the loss of executors.  The frame
    is persisted while the checkpoint is written, so its plan runs once
    instead of once for the result and again for the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
