"""Session settings and the shared working folder of a job.

Written tables, streaming checkpoints and lineage cuts go under the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage so that a job survives
the loss of any executor. Only a local session may fall back to a fresh scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "nestcast",
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in SESSION_DEFAULTS.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.driver.memory", driver_memory)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or, failing that, the folder above the context's
    checkpoint directory). A local session without either gets a new scratch folder; a
    cluster session without one is an error, since a machine-local folder would not
    survive losing that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir():
        # setCheckpointDir adds a per-application subfolder; use the folder above it.
        return os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="nestcast-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder for the outputs of ``job`` run over the tables in ``source``.

    The same job over the same input lands in the same folder, so a rerun replaces its
    earlier output and a restarted stream finds its checkpoint again.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "nestcast", job, digest)


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return it read from there.

    Used where several branches of one plan start from the same expensive rows: each
    branch prunes different columns, so Spark cannot reuse one shuffle for all of them
    and would recompute the rows once per branch. A reliable checkpoint is written to
    shared storage, so losing an executor afterwards costs a re-read, not a recompute;
    the rows keep their partitioning, so joins on the same keys need no new shuffle.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
