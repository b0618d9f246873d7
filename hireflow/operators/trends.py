"""How applications to an opening develop over time: waiting times and change points.

Applications are counted per opening and day before anything else, so an
opening that draws a tenth of all applications is a few hundred rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCEPTED = "Accepted"
# Evidence above which a change of level is more than chance, also over all days tried.
LEAST_EVIDENCE = 20.0
# Splits whose evidence is this close are equal; the earliest counts.
TIE = 1e-9


def time_to_accept_curve(openings: DataFrame, applicants: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per company, the share of openings still without an accepted applicant at each age.

    A Kaplan-Meier estimate: an opening that still waits, or was closed without
    an acceptance, counts as long as it was watched. Ages are whole days since
    the opening's creation. Returns a row per company and age at which an
    opening was accepted: company, age_days, at_risk (openings accepted or
    watched until that age or later), accepted and waiting_share.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    born = openings.where(F.col("created_at") < now).select(
        "job_id", "company", F.to_date("created_at").alias("born"),
        F.to_date(F.when(F.col("status") == "Open", now).otherwise(F.least("modified_at", now))).alias("watched"))
    days = applicants.where((F.col("status") == ACCEPTED) & (F.col("created_at") < now)).select(
        "job_id", F.to_date("created_at").alias("day")).distinct()
    first = days.join(born.select("job_id", "born"), "job_id").where("day >= born").groupBy("job_id").agg(F.min("day").alias("day"))
    ends = born.join(first, "job_id", "left").select(
        "company", F.col("day").isNotNull().cast("int").alias("accepted"),
        F.greatest(F.datediff(F.coalesce("day", "watched"), "born"), F.lit(0)).alias("age_days"))
    ages = ends.groupBy("company", "age_days").agg(F.count(F.lit(1)).alias("ended"), F.sum("accepted").alias("accepted"))
    older = Window.partitionBy("company").orderBy(F.desc("age_days"))
    steps = ages.withColumn("at_risk", F.sum("ended").over(older)).where("accepted > 0")
    younger = Window.partitionBy("company").orderBy("age_days")
    share = F.product(1 - F.col("accepted") / F.col("at_risk")).over(younger)
    return steps.select("company", "age_days", "at_risk", "accepted", share.alias("waiting_share"))


def _level(count: Column, days: Column) -> Column:
    """count * ln(count / days), 0 for no applications."""
    return F.when(count > 0, count * F.log(count / days)).otherwise(0.0)


def application_change_points(openings: DataFrame, applicants: DataFrame, last_day: dt.date) -> DataFrame:
    """The day on which each opening's daily applications jumped or dried up.

    Each opening's days, from its creation to ``last_day``, are split in two
    where a Poisson likelihood ratio gains most. Over days without applications
    that gain has no peak inside, so only splits next to a day with some are
    tried and empty days need no rows. Returns job_id, change_day (the first of
    the second part), mean_before, mean_after and evidence, for openings whose
    evidence is above LEAST_EVIDENCE.
    """
    end = F.lit(last_day)
    daily = applicants.groupBy("job_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    spans = openings.select("job_id", F.to_date("created_at").alias("first_day"), (F.datediff(end, F.to_date("created_at")) + 1).alias("days"))
    counted = daily.join(spans, "job_id").where(F.col("day").between(F.col("first_day"), end))
    job = Window.partitionBy("job_id")
    upto = F.sum("n").over(job.orderBy("day"))
    sums = counted.select("job_id", "first_day", "days", F.sum("n").over(job).alias("total"), F.array(
        F.struct(F.datediff("day", "first_day").alias("n1"), (upto - F.col("n")).alias("c1")),
        F.struct((F.datediff("day", "first_day") + 1).alias("n1"), upto.alias("c1"))).alias("splits"))
    tried = sums.select("job_id", "first_day", "days", "total", F.inline("splits")).where("n1 > 0 and n1 < days")
    c2, n2 = F.col("total") - F.col("c1"), F.col("days") - F.col("n1")
    evidence = 2 * (_level(F.col("c1"), F.col("n1")) + _level(c2, n2) - _level(F.col("total"), F.col("days")))
    scored = tried.select("job_id", F.date_add("first_day", F.col("n1")).alias("change_day"), (F.col("c1") / F.col("n1")).alias("mean_before"),
                          (c2 / n2).alias("mean_after"), evidence.alias("evidence")).where(F.col("evidence") > LEAST_EVIDENCE)
    best = scored.withColumn("most", F.max("evidence").over(job)).where(F.col("evidence") >= F.col("most") * (1 - TIE))
    first = F.min(F.struct("change_day", "mean_before", "mean_after", "evidence")).alias("s")
    return best.groupBy("job_id").agg(first).select("job_id", "s.*")
