"""Session helpers: where jobs keep their output, and how tables are located.

Jobs that write (tables, exports, quarantines, stream sinks and checkpoints)
write below the shared folder the cluster names in ``spark.checkpoint.dir``,
never to a machine-local temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session.

    A session without it gets an error: a folder of the driver's own machine would
    be out of the executors' reach.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share when you start the session")
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's checkpoint folder.

    The copy lies on storage that all executors share, so later steps survive
    the loss of any executor.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/tablewise/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` in the folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def unique_name(prefix: str) -> str:
    """A catalog-safe table name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
