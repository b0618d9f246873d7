"""Posting-ledger health: scope, outcome counts, latency, activity and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.config import Period, StatusSets, ts_lit
from hireflow.functions.columns import count_where, percent


def filter_postings(
    postings: DataFrame, period: Period, company: str | None = None, status: str | None = None
) -> DataFrame:
    """Ledger rows created in the period, optionally one company and one status."""
    cond = period.contains(F.col("created_at"))
    if company is not None:
        cond = cond & (F.col("company") == F.lit(company))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    return postings.where(cond)


def _health_aggs(s: StatusSets) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status").isin(*s.successful)).alias("successful"),
        count_where(F.col("status").isin(*s.failed)).alias("failed"),
        count_where(F.col("status").isin(*s.pending)).alias("pending"),
        count_where(F.col("status").isin(*s.active)).alias("active"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("success_rate", percent(F.col("successful"), F.col("total")))


def posting_health(scoped: DataFrame, statuses: StatusSets | None = None) -> DataFrame:
    """Per company: ledger rows by outcome and the success rate.

    Empty scope gives one row with a NULL company and zeros; the fallback row
    comes from a global aggregate, so no driver-side check is needed.
    """
    s = statuses or StatusSets()
    per_company = _with_rate(scoped.groupBy("company").agg(*_health_aggs(s)))
    overall = scoped.agg(F.count(F.lit(1)).alias("n"))
    empty = overall.where(F.col("n") == 0).select(
        F.lit(None).cast("string").alias("company"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("total", "successful", "failed", "pending", "active")],
        F.lit(0.0).alias("success_rate"),
    )
    return per_company.unionByName(empty)


def latency_hours(created: str = "created_at", posted: str = "posted_at") -> Column:
    """Fractional hours from ledger creation to posting; negative values kept."""
    return F.expr(f"timestampdiff(MICROSECOND, {created}, {posted})") / F.lit(3.6e9)


def posting_latency(scoped: DataFrame) -> DataFrame:
    """Per company: mean hours to posting over rows with a posted time (0 when none)."""
    hours = F.when(F.col("posted_at").isNotNull(), latency_hours())
    return scoped.groupBy("company").agg(
        F.coalesce(F.avg(hours), F.lit(0.0)).alias("mean_hours"),
        F.count(hours).alias("counted"),
    )


def last_sync(postings: DataFrame, statuses: StatusSets | None = None) -> DataFrame:
    """Latest creation time among successfully posted rows (all time)."""
    s = statuses or StatusSets()
    return postings.agg(
        F.max(F.when(F.col("status").isin(*s.successful), F.col("created_at"))).alias("last_sync"))


def daily_activity(postings: DataFrame, as_of: dt.datetime, days: int = 7,
                   statuses: StatusSets | None = None) -> DataFrame:
    """Per creation day since as_of - days: posted, failed and pending counts, newest first."""
    s = statuses or StatusSets()
    since = as_of - dt.timedelta(days=days)
    return (
        postings.where(F.col("created_at") >= ts_lit(since))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            count_where(F.col("status").isin(*s.successful)).alias("posted"),
            count_where(F.col("status").isin(*s.failed)).alias("failed"),
            count_where(F.col("status").isin(*s.pending)).alias("pending"),
        )
        .orderBy(F.desc("day"))
    )


def recent_postings(postings: DataFrame, k: int = 5) -> DataFrame:
    """The k newest ledger rows by creation time."""
    return (
        postings.orderBy(F.desc("created_at"), F.asc("posting_id"))
        .limit(k)
        .select("posting_id", "job_id", "status", "posted_at", "board_job_id", "created_at")
    )


def failure_alerts(postings: DataFrame, as_of: dt.datetime, hours: int = 24,
                   statuses: StatusSets | None = None) -> DataFrame:
    """Failed ledger rows created in the hours before as_of (no upper bound)."""
    s = statuses or StatusSets()
    since = as_of - dt.timedelta(hours=hours)
    return postings.where(
        F.col("status").isin(*s.failed) & (F.col("created_at") >= ts_lit(since))
    ).select("posting_id", "job_id", "error_message", "created_at")


def failure_summary(alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One alert row with the failure count when it is above zero."""
    return (
        alerts.agg(F.count(F.lit(1)).alias("failed"))
        .where(F.col("failed") > 0)
        .select(
            ts_lit(as_of).alias("as_of"),
            "failed",
            F.concat(F.lit("Failed jobs in last 24hrs: "), F.col("failed").cast("string")).alias("message"),
        )
    )


def posting_status(openings: DataFrame, postings: DataFrame) -> DataFrame:
    """Per opening and ledger row: posted flag and the ledger's key fields."""
    ledger = postings.select(
        "job_id", "posting_id", "status", "method", "board_job_id", "job_url",
        F.col("created_at").alias("posting_created_at"), "posted_at", "last_sync_at", "error_message",
    )
    return openings.select("job_id").join(ledger, "job_id", "left").select(
        "job_id", F.col("posting_id").isNotNull().alias("posted"), "posting_id", "status", "method",
        "board_job_id", "job_url", "posting_created_at", "posted_at", "last_sync_at", "error_message",
    )


def orphan_postings(postings: DataFrame, openings: DataFrame) -> DataFrame:
    """Ledger rows whose opening does not exist."""
    return postings.join(openings.select("job_id"), "job_id", "left_anti").select(
        "posting_id", "job_id", "status", "created_at")


def posting_dashboard(scoped: DataFrame, postings: DataFrame,
                      statuses: StatusSets | None = None) -> DataFrame:
    """Per company of the scope: health, latency and the all-time last sync."""
    s = statuses or StatusSets()
    hours = F.when(F.col("posted_at").isNotNull(), latency_hours())
    per_company = _with_rate(scoped.groupBy("company").agg(
        *_health_aggs(s), F.coalesce(F.avg(hours), F.lit(0.0)).alias("mean_hours")))
    return per_company.crossJoin(last_sync(postings, s)).select(
        "company", "total", "successful", "failed", "pending", "active", "success_rate",
        "mean_hours", "last_sync",
    )


def closed_but_live(postings: DataFrame, openings: DataFrame, live: tuple[str, ...] = ("Posted", "Active")) -> DataFrame:
    """Live ledger rows whose opening is no longer Open: jobs the feed still lists
    although the vacancy is closed or on hold, so they should be withdrawn."""
    state = openings.where(F.col("status") != "Open").select("job_id", F.col("status").alias("opening_status"))
    return postings.where(F.col("status").isin(*live)).join(state, "job_id").select(
        "posting_id", "job_id", "opening_status", F.col("status").alias("posting_status"), "posted_at")


def explain_missing_jobs(openings: DataFrame, postings: DataFrame, listed: DataFrame,
                         statuses: StatusSets = StatusSets()) -> DataFrame:
    """Why each opening that ``listed`` (referencenumber) lacks is not on the job board.

    The first reason that holds is given, with the opening's latest ledger row.
    """
    ledger = postings.groupBy("job_id").agg(
        F.max(F.struct("created_at", "posting_id", "status", "error_message")).alias("latest"),
        F.max(F.coalesce(F.col("status").isin(*statuses.active), F.lit(False))).alias("live"))
    missing = openings.join(listed.select(F.col("referencenumber").alias("job_id")), "job_id", "left_anti").join(ledger, "job_id", "left")
    empty = lambda c: F.coalesce(F.col(c), F.lit("")) == ""
    incomplete = (empty("job_title") | empty("company") | empty("description")
                  | (empty("city") & empty("state") & empty("country")))
    reason = (F.when(~F.col("post_enabled"), "not_flagged")
              .when(~F.col("status").eqNullSafe("Open"), "not_open")
              .when(F.col("latest").isNull(), "never_posted")
              .when(~F.col("live") & F.col("latest.status").isin(*statuses.failed), "failed")
              .when(~F.col("live"), "not_live")
              .when(incomplete, "incomplete")
              .otherwise("feed_outdated"))
    return missing.select("job_id", reason.alias("reason"), F.col("latest.posting_id").alias("posting_id"),
                          F.col("latest.status").alias("posting_status"), F.col("latest.error_message").alias("error_message"))


def delivery_gaps(envelopes: DataFrame, longest: dt.timedelta) -> DataFrame:
    """Silences of the webhook that lasted longer than ``longest``: last_before, first_after.

    A gap of that length can't lie within one slot of the same length, so each
    slot's first and last delivery are enough. The window over all slots has a
    row per slot of the log's time span, however many deliveries there are.
    """
    slots = envelopes.groupBy(F.window("received_at", f"{int(longest.total_seconds())} seconds").alias("slot")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    following = F.lead("first").over(Window.orderBy("slot.start"))
    gaps = slots.select(F.col("last").alias("last_before"), following.alias("first_after"))
    return gaps.where(F.col("first_after") - F.col("last_before") > F.lit(longest))


def delivery_repeats(envelopes: DataFrame) -> DataFrame:
    """Per day of first receipt: envelopes, those received more than once, those sent again later, all deliveries.

    Senders repeat what they got no answer for, so a day with many repeats
    points at answers that were slow or lost.
    """
    once = envelopes.groupBy("envelope_id").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("n"))
    return once.groupBy(F.to_date("first").alias("day")).agg(
        F.count(F.lit(1)).alias("envelopes"), F.count_if(F.col("n") > 1).alias("repeated"),
        F.count_if(F.col("last") > F.col("first")).alias("sent_again"), F.sum("n").alias("deliveries"))
