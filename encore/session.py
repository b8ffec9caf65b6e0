"""Session-level helpers: the UTC clock and the shared scratch folder.

All calendar columns of the event model are UTC.  Spark derives calendar
fields from the session time zone, so every job pins it to UTC before it
builds a plan.

Jobs that must materialise intermediate tables (sink folders, lineage cuts)
write below the folder that the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder, as in
tests; a cluster session without it is an error, because a machine-local folder
is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the master is local, a new temporary folder is made
    and registered, so that tests and single-machine runs work unchanged.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="encore-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run.

    The folder itself is not created; the first writer creates it.
    """
    return f"{checkpoint_root(spark)}/encore/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    Used before a job overwrites the files it has read, and wherever a plan is
    reused by several actions.  Executors lost later recompute nothing before
    this point.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
