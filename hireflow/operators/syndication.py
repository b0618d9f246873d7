"""Syndication: normalized job records, posting candidates, ledger rows, feed rows,
board API payloads and results, and ledger updates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.config import Settings, ts_lit
from hireflow.functions.columns import (
    blank_to_null, employment_type_code, feed_date, feed_salary, has_salary, is_blank,
    ledger_salary, location,
)
from hireflow.sources.payloads import strict_json

LIVE_STATUSES = ("Posted", "Active")
DEFAULT_EMPLOYMENT_TYPE = "Full-time"
DEFAULT_CURRENCY = "USD"


def normalize_openings(openings: DataFrame, cfg: Settings) -> DataFrame:
    """The normalized job record used by the feed and the board API, one per opening."""
    return openings.select(
        F.col("job_id").alias("external_id"),
        F.col("job_title").alias("title"),
        F.coalesce("description", F.lit("")).alias("description"),
        location(F.col("city"), F.col("state"), F.col("country")).alias("location"),
        "company",
        F.lit(cfg.site).alias("company_url"),
        F.coalesce("employment_type", F.lit(DEFAULT_EMPLOYMENT_TYPE)).alias("employment_type"),
        F.coalesce("experience", F.lit("")).alias("experience_level"),
        F.col("lower_range").alias("salary_min"),
        F.col("upper_range").alias("salary_max"),
        F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
        cfg.job_url(F.col("job_id")).alias("application_url"),
        F.date_format("created_at", "yyyy-MM-dd").alias("posting_date"),
        F.coalesce("department", F.lit("")).alias("department"),
        F.coalesce("designation", F.lit("")).alias("job_category"),
    )


def posting_candidates(
    openings: DataFrame,
    postings: DataFrame,
    cfg: Settings,
    manual: bool = False,
    retry_statuses: Iterable[str] = (),
    open_only: bool = False,
) -> DataFrame:
    """Openings to post: flagged (unless manual) and without any blocking ledger row.

    Any ledger row blocks, Error and Removed included, unless its status is in
    retry_statuses. With auto-posting off nothing is a candidate.
    """
    if not cfg.auto_post and not manual:
        return openings.where(F.lit(False))
    out = openings if manual else openings.where(F.col("post_enabled"))
    if open_only:
        out = out.where(F.col("status") == "Open")
    retry = list(retry_statuses)
    blockers = postings if not retry else postings.where(
        ~F.coalesce(F.col("status").isin(*retry), F.lit(False)))
    return out.join(blockers.select("job_id"), "job_id", "left_anti")


def new_posting_id(job_id: Column) -> Column:
    """Ledger id of the row created for an opening; stable across reruns."""
    return F.concat(F.lit("JBP-"), job_id)


def draft_postings(candidates: DataFrame, currencies: DataFrame, cfg: Settings) -> DataFrame:
    """New Draft ledger rows with location, salary text and application address."""
    symbols = currencies.select("currency", "symbol")
    return candidates.join(symbols, "currency", "left").select(
        new_posting_id(F.col("job_id")).alias("posting_id"),
        "job_id",
        F.lit(None).cast("string").alias("board_job_id"),
        F.lit("Draft").alias("status"),
        F.lit(cfg.method).alias("method"),
        "job_title",
        "company",
        location(F.col("city"), F.col("state"), F.col("country")).alias("location"),
        "employment_type",
        ledger_salary(F.col("lower_range"), F.col("upper_range"), F.col("symbol")).alias("salary_range"),
        "currency",
        F.lit(None).cast("string").alias("job_url"),
        cfg.job_url(F.col("job_id")).alias("application_url"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(False).alias("feed_included"),
        F.col("created_at").alias("opening_created_at"),
        F.lit(None).cast("timestamp_ntz").alias("posted_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_sync_at"),
    )


def feed_job_columns(cfg: Settings, date: Column) -> list[Column]:
    """Feed job fields from opening columns, with the given date text."""
    return [
        F.col("job_title").alias("title"),
        date.alias("date"),
        F.col("job_id").alias("referencenumber"),
        cfg.job_url(F.col("job_id")).alias("url"),
        F.col("company"),
        location(F.col("city"), F.col("state"), F.col("country")).alias("city"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("employment_type", F.lit(DEFAULT_EMPLOYMENT_TYPE)).alias("jobtype"),
        feed_salary(F.col("lower_range"), F.col("upper_range")).alias("salary"),
    ]


def build_feed(postings: DataFrame, openings: DataFrame, cfg: Settings) -> DataFrame:
    """One feed row per live ledger row (Posted or Active) whose opening exists."""
    live = postings.where(F.col("status").isin(*LIVE_STATUSES)).select("posting_id", "job_id")
    joined = live.join(openings, "job_id")
    return joined.select("posting_id", *feed_job_columns(cfg, feed_date(F.col("created_at"))))


def append_rows(candidates: DataFrame, cfg: Settings, as_of: dt.datetime) -> DataFrame:
    """Feed rows of newly posted openings, dated as_of, with category and experience."""
    return candidates.select(
        *feed_job_columns(cfg, feed_date(ts_lit(as_of))),
        blank_to_null(F.col("designation")).alias("category"),
        blank_to_null(F.col("experience")).alias("experience"),
    )


def append_feed(current: DataFrame, candidates: DataFrame, cfg: Settings, as_of: dt.datetime) -> DataFrame:
    """The current feed's jobs plus candidates it does not list yet (idempotent)."""
    listed = current.select(F.col("referencenumber").alias("job_id")).where(F.col("job_id").isNotNull())
    fresh = append_rows(candidates.join(listed, "job_id", "left_anti"), cfg, as_of)
    cols = ["referencenumber", "appended", "title", "date", "url", "company", "city", "description",
            "jobtype", "salary", "category", "experience"]
    old = current.withColumn("appended", F.lit(False))
    for c in ("category", "experience"):
        if c not in old.columns:
            old = old.withColumn(c, F.lit(None).cast("string"))
    return old.select(*cols).unionByName(fresh.withColumn("appended", F.lit(True)).select(*cols))


def api_requests(candidates: DataFrame, cfg: Settings) -> DataFrame:
    """Create-job payloads; salary only when both bounds are present and non-zero."""
    jobs = normalize_openings(candidates, cfg)
    salary = F.when(
        has_salary(F.col("salary_min"), F.col("salary_max")),
        F.struct(F.col("salary_min").alias("min"), F.col("salary_max").alias("max"),
                 F.col("currency").alias("currency")),
    )
    payload = F.struct(
        "title", "description", "location",
        employment_type_code(F.col("employment_type")).alias("employmentType"),
        F.col("application_url").alias("applicationUrl"),
        F.col("external_id").alias("externalId"),
        F.col("company").alias("companyName"),
        salary.alias("salary"),
    )
    return jobs.select(F.col("external_id").alias("job_id"), F.to_json(payload).alias("payload"))


_JOB_TYPE = "struct<id:string,sourcedPostingId:string,status:string,jobUrl:string>"
_ERRORS_TYPE = "array<struct<message:string,field:string>>"


def api_results(responses: DataFrame) -> DataFrame:
    """Classify each board API response as a success with ids or a failure with a message."""
    v = F.col("_payload")
    parsed = responses.select(
        "request_id", "posting_id", "job_id", "status_code", "body", "received_at",
        strict_json(responses.sparkSession, F.col("body")).alias("_payload"),
    ).select(
        "request_id", "posting_id", "job_id", "status_code", "body", "received_at",
        F.try_variant_get(v, "$.data.createJob.job", _JOB_TYPE).alias("job"),
        F.try_variant_get(v, "$.data.createJob.errors", _ERRORS_TYPE).alias("errors"),
    )
    ok_status = F.col("status_code") == 200
    has_errors = F.coalesce(F.size("errors") > 0, F.lit(False))
    success = ok_status & ~has_errors & F.col("job").isNotNull()
    message = (
        F.when(~ok_status, F.concat(F.lit("HTTP "), F.col("status_code").cast("string"), F.lit(": "),
                                    F.coalesce("body", F.lit(""))))
        .when(has_errors, F.array_join(F.transform("errors", lambda e: e["message"]), "; "))
        .when(~success, F.lit("Invalid response"))
    )
    return parsed.select(
        "request_id", "posting_id", "job_id", "received_at",
        success.alias("success"),
        F.when(success, F.col("job.id")).alias("board_job_id"),
        F.when(success, F.col("job.sourcedPostingId")).alias("sourced_posting_id"),
        F.when(success, F.col("job.jobUrl")).alias("job_url"),
        message.alias("message"),
    )


def latest_results(results: DataFrame) -> DataFrame:
    """One result per posting: latest received_at, ties by greatest request_id."""
    latest = results.groupBy("posting_id").agg(
        F.max(F.struct("received_at", "request_id", "success", "board_job_id", "job_url", "message"))
        .alias("r"))
    return latest.select("posting_id", "r.*")


LEDGER_COLUMNS = (
    "posting_id", "job_id", "board_job_id", "status", "method", "job_title", "company", "location",
    "employment_type", "salary_range", "currency", "job_url", "application_url", "error_message",
    "feed_included", "created_at", "posted_at", "last_sync_at",
)


def apply_posting_results(postings: DataFrame, results: DataFrame, cfg: Settings,
                          as_of: dt.datetime) -> DataFrame:
    """Next ledger snapshot: API successes become Posted, everything else with a result Error.

    THIRD_PARTY, unknown methods and API without a token always fail.
    """
    r = latest_results(results).select(
        "posting_id", F.lit(True).alias("has_result"), F.col("success").alias("r_success"),
        F.col("board_job_id").alias("r_board_job_id"), F.col("job_url").alias("r_job_url"),
        F.col("message").alias("r_message"))
    j = postings.join(r, "posting_id", "left")
    has = F.coalesce(F.col("has_result"), F.lit(False))
    usable = (F.col("method") == "API") & F.lit(cfg.has_token)
    posted = has & usable & F.col("r_success")
    refusal = (
        F.when(F.col("method") == "THIRD_PARTY", F.lit("Third-party posting is not supported"))
        .when(F.col("method") != "API",
              F.concat(F.lit("Unsupported posting method: "), F.coalesce("method", F.lit(""))))
        .otherwise(F.lit("API token not configured"))
    )
    failure_message = F.when(usable, F.coalesce(F.col("r_message"), F.lit("Unknown error"))).otherwise(refusal)
    now = ts_lit(as_of)
    updated = {
        "status": F.when(posted, F.lit("Posted")).when(has, F.lit("Error")).otherwise(F.col("status")),
        "posted_at": F.when(posted, now).otherwise(F.col("posted_at")),
        "board_job_id": F.when(posted, F.col("r_board_job_id")).otherwise(F.col("board_job_id")),
        "job_url": F.when(posted, F.col("r_job_url")).otherwise(F.col("job_url")),
        "error_message": F.when(has & ~posted, failure_message).otherwise(F.col("error_message")),
        "last_sync_at": F.when(has, now).otherwise(F.col("last_sync_at")),
    }
    return j.select(*[updated.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def _latest_board_ids(postings: DataFrame) -> DataFrame:
    return (
        postings.where(~is_blank(F.col("board_job_id")))
        .groupBy("job_id")
        .agg(F.max(F.struct("created_at", "posting_id", "board_job_id")).alias("b"))
        .select("job_id", F.col("b.board_job_id").alias("ledger_board_id"))
    )


def sync_board_ids(openings: DataFrame, postings: DataFrame) -> DataFrame:
    """Openings with the latest non-empty ledger board id copied onto them."""
    j = openings.join(_latest_board_ids(postings), "job_id", "left")
    return j.select(*[
        (F.coalesce("ledger_board_id", "board_job_id") if c == "board_job_id" else F.col(c)).alias(c)
        for c in openings.columns
    ])


def mark_feed_included(postings: DataFrame, feed: DataFrame) -> DataFrame:
    """Set the feed flag on ledger rows in the feed; never clear it."""
    in_feed = feed.select("posting_id").distinct().withColumn("in_feed", F.lit(True))
    j = postings.join(in_feed, "posting_id", "left")
    return j.select(*[
        (F.col("feed_included") | F.coalesce("in_feed", F.lit(False))).alias(c)
        if c == "feed_included" else F.col(c)
        for c in postings.columns
    ])


SYNC_OK = "Status sync completed"
SYNC_MISSING = "No board job id found for this posting"


def touch_sync(postings: DataFrame, job_ids: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Stamp the sync time on each requested job's ledger row that has a board id.

    A job's ledger row is its earliest by created_at, then posting_id. Returns
    (outcomes, next ledger snapshot).
    """
    first = postings.groupBy("job_id").agg(
        F.min(F.struct("created_at", "posting_id", "board_job_id", "last_sync_at")).alias("p"))
    req = job_ids.select("job_id").distinct().join(first, "job_id", "left")
    ok = ~is_blank(F.col("p.board_job_id"))
    outcomes = req.select(
        "job_id",
        F.col("p.posting_id").alias("posting_id"),
        ok.alias("success"),
        F.when(ok, F.lit(SYNC_OK)).otherwise(F.lit(SYNC_MISSING)).alias("message"),
        F.when(ok, ts_lit(as_of)).otherwise(F.col("p.last_sync_at")).alias("last_sync_at"),
    )
    stamped = outcomes.where("success").select("posting_id", F.lit(True).alias("stamp"))
    ledger = postings.join(stamped, "posting_id", "left").select(*[
        F.when(F.col("stamp"), ts_lit(as_of)).otherwise(F.col(c)).alias(c) if c == "last_sync_at"
        else F.col(c)
        for c in postings.columns
    ])
    return outcomes, ledger


def posted_ledger_rows(drafts: DataFrame, cfg: Settings, as_of: dt.datetime,
                       deliveries: DataFrame | None = None) -> DataFrame:
    """Ledger rows of drafts after delivery.

    XML_FEED appends to the feed and always succeeds (the board id is the
    opening id); API takes its outcome from ``deliveries`` (api_results);
    THIRD_PARTY and unknown methods end in Error.
    """
    now = ts_lit(as_of)
    if cfg.method == "XML_FEED":
        out = drafts.select(
            *[c for c in drafts.columns if c not in (
                "status", "board_job_id", "posted_at", "last_sync_at", "feed_included", "error_message")],
            F.lit("Posted").alias("status"), F.col("job_id").alias("board_job_id"),
            now.alias("posted_at"), now.alias("last_sync_at"), F.lit(True).alias("feed_included"),
            F.lit(None).cast("string").alias("error_message"),
        )
    elif cfg.method == "API" and deliveries is not None:
        led = drafts.withColumn("created_at", now)
        out = apply_posting_results(led.select(*LEDGER_COLUMNS), deliveries, cfg, as_of)
        out = out.join(drafts.select("posting_id", "opening_created_at"), "posting_id")
    else:
        reason = ("Third-party posting is not supported" if cfg.method == "THIRD_PARTY"
                  else "API token not configured" if cfg.method == "API" and not cfg.has_token
                  else "No API response recorded" if cfg.method == "API"
                  else f"Unsupported posting method: {cfg.method}")
        out = drafts.select(
            *[c for c in drafts.columns if c not in ("status", "last_sync_at", "error_message")],
            F.lit("Error").alias("status"), now.alias("last_sync_at"),
            F.lit(reason).alias("error_message"),
        )
    if "created_at" not in out.columns:
        out = out.withColumn("created_at", now)
    return out


def posting_retry_queue(postings: DataFrame, openings: DataFrame, results: DataFrame,
                        failed_statuses: tuple[str, ...] = ("Error", "Failed")) -> DataFrame:
    """Failed ledger rows of openings still flagged for posting, with their delivery history.

    These are the rows that ``posting_candidates(retry_statuses=...)`` would
    post again. attempts counts the board responses logged for the row;
    last_message is the latest response's message.
    """
    history = results.groupBy("posting_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("received_at", "request_id", "message")).alias("last"),
    )
    flagged = openings.where(F.col("post_enabled")).select("job_id")
    failed = postings.where(F.col("status").isin(*failed_statuses)).join(flagged, "job_id", "left_semi")
    return failed.join(history, "posting_id", "left").select(
        "posting_id", "job_id", "status", "error_message",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.received_at").alias("last_response_at"),
        F.col("last.message").alias("last_message"),
    )
