"""Import CSV files of edited openings: good lines change the openings, bad ones are set aside."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireflow.config import ts_lit
from hireflow.sources.storage import write_snapshot, write_snapshots

STATUSES = ("Open", "Closed", "On Hold")
AMOUNTS = ("lower_range", "upper_range")
EDITED = ("job_title", "description", "company", "status", *AMOUNTS)
FILE_SCHEMA = ", ".join(f"{c} string" for c in ("line", "job_id", *EDITED))
#: Stands for a quoted empty text while reading, as the reader takes '' for NULL. A private character.
_EMPTY = "\ue000"


def read_opening_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all CSV files under `path` as stored: line, job_id and EDITED, all texts but the line number.

    Files have a header. Texts may hold line breaks and doubled quotes; "" is an
    empty text and nothing at all is NULL. A file is read by one task, since only
    its beginning tells whether a line break stands inside quotes.
    """
    raw = spark.read.schema(FILE_SCHEMA).options(
        header=True, multiLine=True, escape='"', emptyValue=_EMPTY, mode="FAILFAST").csv(path)
    text = lambda c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c)
    return raw.select(F.col("line").cast("bigint").alias("line"), *[text(c) for c in ("job_id", *EDITED)])


def judge_lines(lines: DataFrame, openings: DataFrame, range_width: int = 100_000) -> DataFrame:
    """Each line's outcome: bad_status, bad_amount, inserted, updated or unchanged.

    Adds `outcome` and `new`, the typed values of a good line. Good lines apply in
    line order, so each is compared with the one before it for the same opening,
    else with the stored opening. That state is carried over ranges of
    `range_width` lines: an opening with very many lines is spread over tasks.
    """
    number = {c: F.col(c).try_cast("decimal(18,2)") for c in AMOUNTS}
    bad_amount = F.lit(False)
    for c in AMOUNTS:
        bad_amount = bad_amount | (F.col(c).isNotNull() & number[c].isNull())
    problem = F.when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), "bad_status").when(bad_amount, "bad_amount")
    checked = lines.withColumns({"problem": problem, "new": F.struct(*[number.get(c, F.col(c)).alias(c) for c in EDITED]),
                                 "range": F.floor(F.col("line") / range_width)})
    good = checked.where("problem is null")
    stored = openings.join(good.select("job_id"), "job_id", "left_semi").select(
        "job_id", F.lit(None).cast("bigint").alias("range"), F.struct(*EDITED).alias("last"))
    ends = good.groupBy("job_id", "range").agg(F.max_by("new", "line").alias("last")).unionByName(stored)
    carried = ends.withColumn("carried", F.lag("last").over(
        Window.partitionBy("job_id").orderBy(F.col("range").asc_nulls_first()))).where("range is not null").drop("last")
    before = F.lag("new").over(Window.partitionBy("job_id", "range").orderBy("line"))
    compared = good.withColumn("before", before).join(carried, ["job_id", "range"]).withColumn("before", F.coalesce("before", "carried"))
    outcome = F.when(F.col("before").isNull(), "inserted").when(F.col("before") != F.col("new"), "updated").otherwise("unchanged")
    columns = [*lines.columns, "outcome", "new"]
    bad = checked.where("problem is not null").withColumns({"outcome": F.col("problem"), "new": F.when(F.lit(False), F.col("new"))})
    return compared.withColumn("outcome", outcome).select(columns).unionByName(bad.select(columns))


def imported(openings: DataFrame, judged: DataFrame, imported_at: dt.datetime) -> DataFrame:
    """The next openings: each takes the values of its last good line, and new ones are added.

    Columns that the files lack keep their values. New openings aren't posted, and
    were created and modified at `imported_at`.
    """
    last = judged.where(F.col("new").isNotNull()).groupBy("job_id").agg(F.max_by("new", "line").alias("new"))
    added = {"post_enabled": F.lit(False), "created_at": ts_lit(imported_at), "modified_at": ts_lit(imported_at)}
    both = openings.withColumn("known", F.lit(True)).join(last, "job_id", "full_outer")
    value = lambda c: (F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) if c in EDITED else
                       F.when(F.col("known"), F.col(c)).otherwise(added[c]) if c in added else F.col(c))
    return both.select(*[value(c).alias(c) for c in openings.columns])


def import_openings(spark: SparkSession, path: str, openings: DataFrame, imported_at: dt.datetime, folder: str) -> DataFrame:
    """Import all files under `path`; returns a row per line with its outcome and, for good lines, its values.

    Writes to `folder`: lines (as judged), openings (the next snapshot) and
    quarantine (bad lines with reason and original values). Importing the same
    files into the written openings inserts nothing.
    """
    write_snapshot(judge_lines(read_opening_files(spark, path), openings), folder, "lines")
    judged = spark.read.parquet(f"{folder}/lines")
    bad = judged.where("new is null").drop("new").withColumnRenamed("outcome", "reason")
    write_snapshots([(imported(openings, judged, imported_at), "openings"), (bad, "quarantine")], folder)
    return judged.select("line", "job_id", "outcome", *[F.col(f"new.{c}").alias(c) for c in EDITED])
