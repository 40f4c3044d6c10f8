"""Working folders for jobs that write intermediate or streaming output.

Jobs write under the shared folder the cluster names in
`spark.checkpoint.dir`. Only when that setting is absent and Spark runs in
local mode (tests, a laptop) is a private temporary folder created and
registered as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shopflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root (not created until written)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df):
    """Materialize a DataFrame that several later steps read, and cut its lineage.

    Uses a reliable checkpoint into the session's checkpoint folder, so the
    consumers read stored data instead of each recomputing it from the raw
    topics, a lost executor does not send the job back to the raw input, and
    the plans that follow stay small.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
