"""Folders a job writes to.

Jobs write their tables below the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor can read what another wrote and lineage can be cut by a written table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured. Only a local session without one gets a fresh
    temporary folder, since there every task runs on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tripmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the context at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/tripmart/{job}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``, as a sign that a step is complete."""
    fs, hpath = _file_system(spark, path)
    fs.create(hpath, True).close()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written by Spark) rather than a single file."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def holds_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds at least one visible data file (plain or partitioned)."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _file_system(spark, path)
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().toString()
        rel = name[len(str(fs.makeQualified(hpath).toString())):]
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            return True
    return False


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively. Callers pass only folders they wrote in the same run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def data_files(spark: SparkSession, pattern: str) -> list[str]:
    """The files with content that match ``pattern``, without names that begin with "_" or ".", sorted."""
    fs, hpath = _file_system(spark, pattern)
    found = [f for f in fs.globStatus(hpath) or [] if f.isFile() and f.getLen() > 0 and f.getPath().getName()[0] not in "_."]
    return sorted(str(f.getPath().toString()) for f in found)


def file_names(spark: SparkSession, folder: str) -> set[str]:
    """The names of what lies directly in ``folder``; none if it does not exist."""
    fs, hpath = _file_system(spark, folder)
    return {str(f.getPath().getName()) for f in fs.listStatus(hpath)} if fs.exists(hpath) else set()
