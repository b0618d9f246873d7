"""Output folders for snapshots, feeds and exports.

Every write goes to a new folder under the shared folder the session names in
``spark.checkpoint.dir``; inputs are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage that every executor can reach."
        )
    return configured.rstrip("/")


def new_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, never reused folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/hireflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df, folder: str, name: str) -> str:
    """Write one table snapshot as Parquet into its own sub-folder."""
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_snapshots(items: list[tuple], folder: str, parallel: int = 4) -> list[str]:
    """Write independent ``(DataFrame, name)`` outputs as concurrent Spark jobs.

    Each output is its own job; running them from several driver threads lets
    small jobs overlap and keeps the cluster busy while one job waits on a
    straggler.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items)))) as pool:
        futures = [pool.submit(write_snapshot, df, folder, name) for df, name in items]
        return [f.result() for f in futures]
