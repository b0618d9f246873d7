"""Daily application figures that are kept up to date, and reports on any period from them.

A store is a folder. Each delivery of applications adds its own daily figures, so an update reads the new
applications only, and a late row changes an earlier day without that day being read again. ``merge``
gathers the deliveries from time to time, which keeps reports fast after thousands of them. A report reads
figures, never applications:

    <store>/deliveries/<name>/<attempt>     figures of one delivery
    <store>/merged/<number>/<attempt>       figures of all deliveries that merged/<number>-names lists

Every write goes to a new folder and counts once it is complete, so a job that failed can simply run again.
One job at a time may write to a store.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireflow.config import Period
from hireflow.operators.reports import candidate_key
from hireflow.sources.storage import filesystem
from hireflow.streaming.store import committed, exists, new_attempt

#: One row per company, day of application and age of the opening on that day. ``candidates`` is a
#: HyperLogLog sketch of the addresses; sketches of any rows can be united.
FIGURES = "company string, day date, days int, applications bigint, channel_applications bigint, candidates binary"
#: Log2 of a sketch's registers: a standard error of 0.8%.
SKETCH_SIZE = 14


def daily_figures(applicants: DataFrame, openings: DataFrame, channel: str) -> DataFrame:
    """The figures of some applications; those without an opening are left out.

    Applications are summed per opening and day before the join, so a busy opening adds one row a day to it."""
    per_day = applicants.groupBy("job_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("source") == channel).alias("channel_applications"),
        F.hll_sketch_agg(candidate_key(F.col("email")), SKETCH_SIZE).alias("candidates"))
    owners = openings.select("job_id", "company", F.to_date("created_at").alias("opened"))
    return _summed(per_day.join(owners, "job_id").withColumn("days", F.datediff("day", "opened")))


def _summed(figures: DataFrame) -> DataFrame:
    return figures.groupBy("company", "day", "days").agg(
        F.sum("applications").alias("applications"), F.sum("channel_applications").alias("channel_applications"),
        F.hll_union_agg("candidates").alias("candidates"))


def _complete(spark: SparkSession, folder: str) -> str | None:
    """The complete attempt in a folder, if there is one."""
    return next((f"{folder}/{name}" for name in _names(spark, folder) if committed(spark, f"{folder}/{name}")), None)


def _names(spark: SparkSession, folder: str) -> list[str]:
    if not exists(spark, folder):
        return []
    fs, path = filesystem(spark, folder)
    return sorted(str(entry.getPath().getName()) for entry in fs.listStatus(path))


def add_delivery(store: str, name: str, applicants: DataFrame, openings: DataFrame, channel: str) -> bool:
    """Add the figures of one delivery of applications; False if a delivery of that name is already in.

    Only ``applicants``, the delivery's own rows, are read."""
    folder = f"{store}/deliveries/{quote(name, safe='')}"
    if _complete(applicants.sparkSession, folder):
        return False
    daily_figures(applicants, openings, channel).write.parquet(f"{folder}/{new_attempt()}")
    return True


def _newest_merge(spark: SparkSession, store: str) -> tuple[int, str | None, set[str]]:
    """Number and figures of the newest complete merge, and the deliveries in it."""
    numbers = [int(n) for n in _names(spark, f"{store}/merged") if n.isdigit()]
    for number in sorted(numbers, reverse=True):
        if figures := _complete(spark, f"{store}/merged/{number}"):
            names = _complete(spark, f"{store}/merged/{number}-names")
            return number, figures, {row.name for row in spark.read.parquet(names).toLocalIterator()}
    return max(numbers, default=0), None, set()


def _parts(spark: SparkSession, store: str) -> tuple[int, list[str], set[str]]:
    number, merged, names = _newest_merge(spark, store)
    later = {n: path for n in _names(spark, f"{store}/deliveries")
             if n not in names and (path := _complete(spark, f"{store}/deliveries/{n}"))}
    return number, [merged] * bool(merged) + list(later.values()), names | set(later)


def stored_figures(spark: SparkSession, store: str) -> DataFrame:
    """All figures of a store, in several rows where several deliveries hold the same day."""
    paths = _parts(spark, store)[1]
    return spark.read.schema(FIGURES).parquet(*paths) if paths else spark.createDataFrame([], FIGURES)


def merge(spark: SparkSession, store: str) -> None:
    """Gather the figures of all deliveries in one table, in order of days, so that a report reads its period only."""
    number, paths, names = _parts(spark, store)
    if paths:
        target = f"{store}/merged/{number + 1}"
        # The names go first: a merge counts once its figures are complete.
        spark.createDataFrame([(n,) for n in sorted(names)], "name string").write.parquet(f"{target}-names/{new_attempt()}")
        rows = _summed(spark.read.schema(FIGURES).parquet(*paths))
        rows.repartitionByRange("day", "company").sortWithinPartitions("day").write.parquet(f"{target}/{new_attempt()}")


def period_report(figures: DataFrame, period: Period) -> DataFrame:
    """Per company with applications in the period: company, applications, channel_applications, candidates,
    median_days, p90_days.

    ``candidates`` estimates the distinct addresses. The last two are the smallest ages of an opening, in days, that
    at least 50% and 90% of the applications don't exceed; applications before the opening's date don't count there."""
    ages = figures.where(period.contains(F.col("day").cast("timestamp_ntz"))).groupBy("company", "days").agg(
        F.sum("applications").alias("n"), F.sum("channel_applications").alias("channel"), F.hll_union_agg("candidates").alias("candidates"))
    counted = F.when(F.col("days") >= 0, F.col("n"))
    company = Window.partitionBy("company")
    ages = ages.withColumns({"upto": F.sum(counted).over(company.orderBy("days")), "all": F.sum(counted).over(company)})
    reached = lambda percent: F.min(F.when((F.col("days") >= 0) & (100 * F.col("upto") >= percent * F.col("all")), F.col("days")))
    return ages.groupBy("company").agg(
        F.sum("n").alias("applications"), F.sum("channel").alias("channel_applications"),
        F.hll_sketch_estimate(F.hll_union_agg("candidates")).cast("double").alias("candidates"),
        reached(50).alias("median_days"), reached(90).alias("p90_days"))
