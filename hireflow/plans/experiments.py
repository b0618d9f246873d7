"""A/B test lifecycle jobs: launch active tests, complete finished ones, promote winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators import experiments as ab
from hireflow.sources.storage import write_snapshot

LAUNCH_COLUMNS = ("campaign_id", "variant", "job_title", "description", "company", "post_enabled",
                  "base_job_id")


def launch_ab_tests(spark: SparkSession, campaigns: DataFrame, openings: DataFrame, folder: str) -> DataFrame:
    """Create the variant openings of every Active test that has none yet.

    Writes the next openings (variants appended), the next campaigns (variant
    ids recorded, default texts filled) and the rejected campaigns.
    """
    ready, rejected = ab.launchable(campaigns, openings)
    filled = ab.default_variants(ready, openings)
    launched_path = write_snapshot(ab.spawn_variants(filled, openings), folder, "variants")
    launched = spark.read.parquet(launched_path)
    write_snapshot(openings.unionByName(launched.select(*openings.columns)), folder, "openings")
    updated = ab.record_variant_ids(
        campaigns.join(filled.select("campaign_id", F.col("a_title").alias("_a"),
                                     F.col("a_description").alias("_ad"), F.col("b_title").alias("_b")),
                       "campaign_id", "left")
        .withColumn("a_title", F.coalesce("_a", "a_title"))
        .withColumn("a_description", F.when(F.col("_a").isNotNull(), F.col("_ad")).otherwise(F.col("a_description")))
        .withColumn("b_title", F.coalesce("_b", "b_title"))
        .drop("_a", "_ad", "_b"),
        launched)
    write_snapshot(updated, folder, "campaigns")
    write_snapshot(rejected, folder, "rejected")
    return launched.select(*LAUNCH_COLUMNS)


COMPLETE_COLUMNS = ("campaign_id", "a_applications", "b_applications", "a_rate", "b_rate", "chi2",
                    "significant", "confidence", "winner", "gap", "advice")


# Written onto the campaign with the prefix result_; a later run replaces them.
STORED_RESULTS = ("winner", "confidence", "significant", "a_applications", "b_applications", "a_rate", "b_rate",
                  "advice")


def completed_verdicts(campaigns: DataFrame, applicants: DataFrame, views: DataFrame | None = None) -> DataFrame:
    done = campaigns.where(F.col("status") == "Completed")
    return ab.ab_significance(ab.variant_metrics(done, applicants, views)).select(
        "*", *ab.conclusion_columns())


def complete_ab_tests(spark: SparkSession, campaigns: DataFrame, applicants: DataFrame, folder: str,
                      views: DataFrame | None = None) -> DataFrame:
    """Evaluate every Completed test and write its results onto the next campaigns snapshot."""
    results_path = write_snapshot(completed_verdicts(campaigns, applicants, views).select(*COMPLETE_COLUMNS),
                                  folder, "results")
    results = spark.read.parquet(results_path)
    stored = {f"result_{c}": c for c in STORED_RESULTS}
    annotated = campaigns.drop(*stored).join(
        results.select("campaign_id", *[F.col(c).alias(name) for name, c in stored.items()]), "campaign_id", "left")
    write_snapshot(annotated, folder, "campaigns")
    return results


def promote_winners(spark: SparkSession, campaigns: DataFrame, applicants: DataFrame, openings: DataFrame,
                    folder: str) -> DataFrame:
    """Copy each Completed test's winning opening; write the grown openings snapshot.

    A copy's id derives from its campaign, so running again on that snapshot adds no copy twice.
    """
    outcomes, copies = ab.promote_winners(completed_verdicts(campaigns, applicants), openings)
    new = copies.join(openings.select("job_id"), "job_id", "left_anti")
    write_snapshot(openings.unionByName(new), folder, "openings")
    return outcomes


MEASURED_RESULTS = {"a_applications": "a_applications", "a_views": "a_views", "a_conversion": "a_rate",
                    "b_applications": "b_applications", "b_views": "b_views", "b_conversion": "b_rate",
                    "winner": "winner", "confidence": "confidence", "significant": "significant"}


def run_ab_tests(spark: SparkSession, campaigns: DataFrame, openings: DataFrame, applicants: DataFrame, views: DataFrame,
                 folder: str) -> DataFrame:
    """The day's A/B test work: launch active tests and judge completed ones on measured page views.

    Writes the next openings under ``<folder>/launch`` and the next campaigns,
    with full results, to ``<folder>/campaigns``. Returns one row per campaign
    with what was done. Running again on both launches nothing.
    """
    plain = campaigns.drop("action", *MEASURED_RESULTS)
    launched = launch_ab_tests(spark, plain, openings, f"{folder}/launch").select(
        "campaign_id", F.lit("launched").alias("started")).distinct()
    rejected = spark.read.parquet(f"{folder}/launch/rejected").select("campaign_id", F.lit("rejected").alias("refused"))
    done = plain.where(F.col("status") == "Completed")
    results = ab.ab_significance(ab.measured_metrics(done, applicants, views)).select(
        "campaign_id", *[F.col(c).alias(name) for name, c in MEASURED_RESULTS.items()])
    action = F.coalesce("started", "refused", F.when(F.col("status") == "Completed", F.lit("completed")))
    updated = spark.read.parquet(f"{folder}/launch/campaigns").join(launched, "campaign_id", "left").join(
        rejected, "campaign_id", "left").join(results, "campaign_id", "left")
    path = write_snapshot(updated.select(*plain.columns, action.alias("action"), *MEASURED_RESULTS), folder, "campaigns")
    return spark.read.parquet(path).select("campaign_id", "action", "a_job_id", "b_job_id", *MEASURED_RESULTS)
