"""Where jobs keep the tables and reports they write.

Jobs that persist results (typed log tables, reports, stream state) keep them
under the shared folder the cluster names in ``spark.checkpoint.dir``: every
executor and the Spark driver can reach it, and it survives the loss of any
one machine. Paths are built from the session's setting; nothing here picks a
machine-local folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing results to a folder that
    only one machine sees would lose them with that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # The context adds a folder of its own, whose name changes with each session.
        root = (spark.sparkContext.getCheckpointDir() or "").rstrip("/").rpartition("/")[0]
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that write tables"
        )
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs
    never share a location."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable location under the shared root for one job over one input."""
    return "/".join([shared_root(spark), "basketlens", dataset_tag(data_dir), *parts])


def contents_version(spark: SparkSession, *paths: str) -> str:
    """A short tag for the present files of some tables: their names, sizes and
    times of change. It changes with any of them, in whichever order files are
    listed. No file is opened; only a count and a sum reach the Spark driver."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    found = files.load(list(paths)).select(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("file"))
    total = found.agg(F.count("*"), F.sum("file")).first()
    return hashlib.sha1(f"{paths} {tuple(total)}".encode("utf-8")).hexdigest()[:12]


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Deletes a folder this library wrote earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder holds a finished Spark write (its _SUCCESS marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def materialise(df):
    """Computes a frame once into the shared checkpoint folder and cuts its
    lineage, so a report can be both written and returned without running
    the scan twice, and a lost executor does not recompute the plan."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
