"""Micro-batch keyed output folders of a streaming job.

Each run of a micro-batch writes its tables under
``<store>/<table>/batch=<id>/attempt=<uuid>``, a folder no earlier attempt
used, so nothing is ever overwritten. A micro-batch is done once its marker
table committed; readers take, per micro-batch, the attempt whose marker
committed, so the partial output of an interrupted attempt is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireflow.sources.storage import filesystem


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    fs, hpath = filesystem(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(hpath))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def new_attempt() -> str:
    return uuid.uuid4().hex[:12]


def attempt_path(store: str, table: str, batch_id: int, attempt: str) -> str:
    return f"{store}/{table}/batch={batch_id:012d}/attempt={attempt}"


def write_attempt(df: DataFrame, store: str, table: str, batch_id: int, attempt: str) -> str:
    path = attempt_path(store, table, batch_id, attempt)
    df.write.mode("errorifexists").parquet(path)
    return path


def done_attempt(spark: SparkSession, store: str, marker: str, batch_id: int) -> str | None:
    """The attempt whose marker table committed for this micro-batch."""
    folder = f"{store}/{marker}/batch={batch_id:012d}"
    if not exists(spark, folder):
        return None
    fs, path = filesystem(spark, folder)
    names = sorted(str(a.getPath().getName()) for a in fs.listStatus(path))
    return next((n.split("=")[1] for n in names if committed(spark, f"{folder}/{n}")), None)


def _batches(spark: SparkSession, folder: str) -> list[int]:
    if not exists(spark, folder):
        return []
    fs, path = filesystem(spark, folder)
    return sorted(int(str(b.getPath().getName()).split("=")[1]) for b in fs.listStatus(path))


def last_done(spark: SparkSession, store: str, marker: str) -> tuple[int, str] | None:
    """The newest done micro-batch and its attempt, None if there is none."""
    for batch_id in reversed(_batches(spark, f"{store}/{marker}")):
        if attempt := done_attempt(spark, store, marker, batch_id):
            return batch_id, attempt
    return None


def read_done(spark: SparkSession, store: str, table: str, schema: StructType, marker: str,
              before: int | None = None) -> DataFrame:
    """A table's rows from the committed attempt of each done micro-batch (optionally before a batch id).

    Micro-batches that ``compact`` has gathered are read from its newest table,
    so only the few after it are looked up one by one.
    """
    gathered, paths = -1, []
    for last in reversed(_batches(spark, f"{store}/compact-{table}")):
        if (before is None or last < before) and (attempt := done_attempt(spark, store, f"compact-{table}", last)):
            gathered, paths = last, [attempt_path(store, f"compact-{table}", last, attempt)]
            break
    for batch_id in _batches(spark, f"{store}/{marker}"):
        if gathered < batch_id and (before is None or batch_id < before) and (
                attempt := done_attempt(spark, store, marker, batch_id)):
            paths.append(attempt_path(store, table, batch_id, attempt))
    if not paths:
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(*paths)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


#: Micro-batches between two compactions.
COMPACT_EVERY = 25


def compact(spark: SparkSession, store: str, table: str, schema: StructType, marker: str, batch_id: int) -> None:
    """After every COMPACT_EVERY micro-batches, gather the table's rows up to ``batch_id`` in one table.

    The single micro-batches stay; readers just don't need them any more."""
    if (batch_id + 1) % COMPACT_EVERY == 0 and not done_attempt(spark, store, f"compact-{table}", batch_id):
        rows = read_done(spark, store, table, schema, marker, before=batch_id + 1)
        write_attempt(rows.hint("rebalance"), store, f"compact-{table}", batch_id, new_attempt())
