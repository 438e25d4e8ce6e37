"""Where jobs keep the tables they write.

Outputs go below a shared folder: ``blotter.work.dir`` when the session sets
it, otherwise ``spark.checkpoint.dir``, the shared folder the cluster names for
lineage cuts. A local-mode session without either gets a fresh temporary folder
of its own; a cluster session without either is an error, because a
machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "blotter.work.dir"


def work_root(spark: SparkSession) -> str:
    """Root folder for written tables, derived from the session settings."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder every executor can reach"
            )
        checkpoint = tempfile.mkdtemp(prefix="blotter-")
        spark.sparkContext.setCheckpointDir(checkpoint)
    return checkpoint.rstrip("/") + "/blotter"


# Version of the layout and meaning of the written tables; a new version
# writes to new folders, so tables written by older code are never read.
LAYOUT_VERSION = 2


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for tables derived from one input folder, so inputs never mix."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/v{LAYOUT_VERSION}/{tag}"


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Path of one written table derived from ``tables_dir``."""
    return "/".join([dataset_root(spark, tables_dir), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder; return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = f"{work_root(spark)}/_lineage"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never a caller-given path)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
