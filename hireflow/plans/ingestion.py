"""Batch ingestion of webhook deliveries, with every side output written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import Settings
from hireflow.operators import ingest
from hireflow.sources.storage import write_snapshot, write_snapshots

OUTCOME_COLUMNS = ("envelope_id", "status_code", "outcome", "job_id")


def outcome_rows(judged: DataFrame) -> DataFrame:
    """The public outcome: job_id only where an opening resolved and the rest passed."""
    keep_job = F.col("outcome").isin("duplicate", "accepted")
    return judged.select("envelope_id", F.col("status_code").cast("int").alias("status_code"), "outcome",
                         F.when(keep_job, F.col("job_id")).alias("job_id"))


def ingest_applications(
    spark: SparkSession,
    envelopes: DataFrame,
    postings: DataFrame,
    openings: DataFrame,
    applicants: DataFrame,
    staff: DataFrame,
    cfg: Settings,
    folder: str,
    known_sources: tuple[str, ...] = (),
    resume_files: DataFrame | None = None,
) -> DataFrame:
    """Judge a batch of deliveries and write outcomes, applicants and side outputs.

    The judged batch is written once and every output is derived from that
    table, so the joins run a single time. Outputs under ``folder``: outcomes,
    new_applicants, applicants (the rows to append to the stored history, which
    is never rewritten), quarantine (rejected deliveries with reason and raw
    body), notifications and new_sources.
    """
    judged_path = write_snapshot(ingest.judge_envelopes(envelopes, postings, openings, applicants, cfg),
                                 folder, "judged")
    judged = spark.read.parquet(judged_path)
    new = ingest.build_applicants(judged.where(F.col("outcome") == "accepted"), cfg.channel, resume_files)
    write_snapshot(new, folder, "new_applicants")
    new = spark.read.parquet(f"{folder}/new_applicants")
    fresh = ingest.as_history_rows(new).join(applicants.select("applicant_id"), "applicant_id", "left_anti")
    recipients = ingest.notification_recipients(staff, cfg.contact_email)
    known = (*known_sources, cfg.channel)
    write_snapshots([
        (outcome_rows(judged), "outcomes"),
        (fresh, "applicants"),
        (judged.where(F.col("outcome") != "accepted").select(
            "envelope_id", "received_at", "signature", F.col("outcome").alias("reason"), "body"), "quarantine"),
        (ingest.applicant_notifications(new, recipients, cfg), "notifications"),
        (ingest.register_sources(new, known), "new_sources"),
    ], folder)
    return spark.read.parquet(f"{folder}/outcomes")


def daily_ingest_outcomes(judged: DataFrame) -> DataFrame:
    """Per day of first receipt and outcome: deliveries and their later replays."""
    return judged.groupBy(F.to_date("received_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("replays"),
    )
