"""Report jobs that combine several operators and write their parts alongside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import Period, ReportScope, StatusSets
from hireflow.operators import health, reports
from hireflow.sources.storage import write_snapshot, write_snapshots


def application_report(spark: SparkSession, applicants: DataFrame, openings: DataFrame, scope: ReportScope,
                       folder: str) -> DataFrame:
    """Applicant-source report: per company volume, share, speed, sources, top opening and advice.

    Writes the KPI, source, weekly trend, top job and recommendation tables
    under ``folder``; the period and channel come from ``scope``. Applicants
    are scanned once: every table derives from their daily counts.
    """
    applicants = spark.read.parquet(write_snapshot(reports.daily_applications(applicants, scope), folder, "daily_applications"))
    metrics = reports.company_metrics(applicants, openings, scope)
    recs = metrics.select("company", "total", F.posexplode(reports.recommendation_codes(metrics)).alias("pos", "code"))
    write_snapshots([
        (reports.application_kpis(applicants, openings, scope), "kpis"),
        (reports.source_share(applicants, openings, scope), "sources"),
        (reports.weekly_trend(applicants, openings, scope), "weekly_trend"),
        (reports.top_jobs_per_company(applicants, openings, scope), "top_jobs"),
        (metrics, "metrics"),
        (recs.select("company", (F.col("pos") + 1).cast("int").alias("position"), "code", "total"),
         "recommendations"),
    ], folder)
    top = spark.read.parquet(f"{folder}/top_jobs")
    metrics = spark.read.parquet(f"{folder}/metrics")
    first = top.where(F.col("rank") == 1).select("company", F.col("job_id").alias("top_job_id"))
    return metrics.join(first, "company", "left").select(
        "company", "total", "channel", "channel_share", "mean_days", "source_count", "top_job_id",
        reports.recommendation_codes(metrics).alias("codes"),
    )


def posting_dashboard(spark: SparkSession, postings: DataFrame, period: Period, folder: str,
                      company: str | None = None, status: str | None = None,
                      statuses: StatusSets | None = None, as_of=None) -> DataFrame:
    """Posting-health dashboard per company; daily activity and newest postings written alongside."""
    scoped = health.filter_postings(postings, period, company, status)
    if as_of is not None:
        write_snapshot(health.daily_activity(postings, as_of, statuses=statuses), folder, "daily_activity")
    write_snapshot(health.recent_postings(postings), folder, "recent_postings")
    return health.posting_dashboard(scoped, postings, statuses)
