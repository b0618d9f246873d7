"""Applicant reports: scope, KPIs, time to apply, sources, trends and top openings.

Applicant rows are the large, skewed side (one opening can draw a tenth of all
applications), so every report aggregates applicants by job_id first, with
map-side partial aggregation, and joins the much smaller per-job result to the
openings afterwards. No join ever sees one row per application of a hot job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.config import Period, ReportScope, StatusSets, date_lit
from hireflow.functions.columns import count_where, is_blank, percent, week_start

UNKNOWN_SOURCE = "Unknown"


def source_name(source: Column) -> Column:
    return F.coalesce(source, F.lit(UNKNOWN_SOURCE))


def _applicant_filter(scope: ReportScope, with_source: bool) -> Column:
    cond = scope.period.contains(F.col("created_at"))
    if scope.job is not None:
        cond = cond & (F.col("job_id") == F.lit(scope.job))
    if with_source and scope.source is not None:
        cond = cond & (F.col("source") == F.lit(scope.source))
    return cond


def _scoped_openings(openings: DataFrame, scope: ReportScope) -> DataFrame:
    out = openings
    if scope.company is not None:
        out = out.where(F.col("company") == F.lit(scope.company))
    if scope.job is not None:
        out = out.where(F.col("job_id") == F.lit(scope.job))
    return out


def filter_applicants(
    applicants: DataFrame, openings: DataFrame, scope: ReportScope, with_source: bool = False
) -> DataFrame:
    """Applicants a report covers, columns unchanged.

    With a company filter the opening must exist and belong to that company
    (a semi-join, never a collected id list); without one, applicants whose
    opening is unknown still count.
    """
    scoped = applicants.where(_applicant_filter(scope, with_source))
    if scope.company is not None:
        keys = _scoped_openings(openings, scope).select("job_id")
        scoped = scoped.join(keys, "job_id", "left_semi")
    return scoped


def daily_applications(applicants: DataFrame, scope: ReportScope) -> DataFrame:
    """Applications in the period counted per opening, source and day: job_id, source, created_at, applications.

    The other reports take these rows in place of applicants, so several of
    them need one scan. created_at is the day's first application.
    """
    return (
        applicants.where(_applicant_filter(scope, False))
        .groupBy("job_id", "source", F.to_date("created_at").alias("day"))
        .agg(F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("applications"))
        .drop("day")
    )


def _count(rows: DataFrame) -> Column:
    """Applications that ``rows`` stand for: applicants, or the counts of ``daily_applications``."""
    return F.sum("applications") if "applications" in rows.columns else F.count(F.lit(1))


def _count_channel(rows: DataFrame, channel: str) -> Column:
    through = F.col("source") == F.lit(channel)
    if "applications" not in rows.columns:
        return count_where(through)
    return F.coalesce(F.sum(F.when(through, F.col("applications"))), F.lit(0).cast("bigint"))


def _per_job(scoped: DataFrame, channel: str) -> DataFrame:
    return scoped.groupBy("job_id").agg(
        _count(scoped).alias("total"),
        _count_channel(scoped, channel).alias("channel"),
    )


def _companies(openings: DataFrame, scope: ReportScope) -> DataFrame:
    return _scoped_openings(openings, scope).select("company").distinct()


def application_kpis(applicants: DataFrame, openings: DataFrame, scope: ReportScope) -> DataFrame:
    """Per company: scoped applications, channel applications and channel share.

    Every company of the openings gets a row (zeros without applications); a
    NULL company row holds applicants whose opening is unknown.
    """
    per_job = _per_job(applicants.where(_applicant_filter(scope, True)), scope.channel)
    owners = _scoped_openings(openings, scope).select("job_id", "company")
    how = "inner" if scope.company is not None else "left"
    per_company = per_job.join(owners, "job_id", how).select("company", "total", "channel")
    zeros = _companies(openings, scope).select(
        "company", F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("channel")
    )
    return (
        zeros.unionByName(per_company)
        .groupBy("company")
        .agg(F.sum("total").alias("total"), F.sum("channel").alias("channel"))
        .select("company", "total", "channel",
                percent(F.col("channel"), F.col("total")).alias("channel_share"))
    )


def time_to_apply(applicants: DataFrame, openings: DataFrame, scope: ReportScope) -> DataFrame:
    """Per company: mean calendar days from opening creation to application.

    Negative lags are dropped, day 0 is kept, and the mean is 0 when nothing
    remains. Applicants are first counted per (job, day), so the join sees at
    most one row per opening and calendar day.
    """
    per_day = (
        applicants.where(_applicant_filter(scope, True))
        .groupBy("job_id", F.to_date("created_at").alias("applied_on"))
        .agg(_count(applicants).alias("n"))
    )
    owners = _scoped_openings(openings, scope).select(
        "job_id", "company", F.to_date("created_at").alias("opened_on")
    )
    lags = per_day.join(owners, "job_id").select(
        "company", "n", F.datediff("applied_on", "opened_on").alias("days")
    ).where(F.col("days") >= 0)
    zeros = _companies(openings, scope).select(
        "company", F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("days")
    )
    return (
        zeros.unionByName(lags)
        .groupBy("company")
        .agg(F.sum(F.col("n") * F.col("days")).alias("day_sum"), F.sum("n").alias("counted"))
        .select(
            "company",
            F.coalesce(F.try_divide(F.col("day_sum").cast("double"), F.col("counted")),
                       F.lit(0.0)).alias("mean_days"),
            F.col("counted").cast("bigint").alias("counted"),
        )
    )


def source_share(applicants: DataFrame, openings: DataFrame, scope: ReportScope) -> DataFrame:
    """Applications per source (NULL as 'Unknown') with percent of the total and rank."""
    counts = (
        filter_applicants(applicants, openings, scope)
        .groupBy(source_name(F.col("source")).alias("source"))
        .agg(_count(applicants).alias("applications"))
    )
    # The windows run over the small per-source aggregate only.
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.desc("applications"), F.asc("source"))
    return counts.select(
        "source",
        "applications",
        (F.col("applications") * 100.0 / F.sum("applications").over(everything)).alias("percent"),
        F.row_number().over(ranked).alias("rank"),
    )


def weekly_trend(applicants: DataFrame, openings: DataFrame, scope: ReportScope) -> DataFrame:
    """Per Monday-based week with scoped applicants: total, channel and percent."""
    return (
        filter_applicants(applicants, openings, scope)
        .groupBy(week_start(F.col("created_at")).alias("week_start"))
        .agg(
            _count(applicants).alias("total"),
            _count_channel(applicants, scope.channel).alias("channel"),
        )
        .select("week_start", "total", "channel",
                percent(F.col("channel"), F.col("total")).alias("channel_percent"))
        .orderBy("week_start")
    )


def _job_ranking(applicants: DataFrame, openings: DataFrame, scope: ReportScope) -> DataFrame:
    """Openings created in the period with their in-period application counts (> 0)."""
    per_job = _per_job(applicants.where(_applicant_filter(scope, False)), scope.channel)
    candidates = _scoped_openings(openings, scope).where(scope.period.contains(F.col("created_at")))
    return (
        candidates.select("job_id", "job_title", "company")
        .join(per_job.where(F.col("total") > 0), "job_id")
        .select(
            "job_id", "job_title", "company",
            F.col("total").alias("applications"),
            F.col("channel").alias("channel_applications"),
            percent(F.col("channel"), F.col("total")).alias("channel_percent"),
        )
    )


def top_jobs(applicants: DataFrame, openings: DataFrame, scope: ReportScope, k: int = 10) -> DataFrame:
    """The k openings with most applications; both must fall in the period."""
    order = [F.desc("applications"), F.asc("job_id")]
    best = _job_ranking(applicants, openings, scope).orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "job_id", "job_title", "company", "applications", "channel_applications", "channel_percent",
    )


def top_jobs_per_company(
    applicants: DataFrame, openings: DataFrame, scope: ReportScope, k: int = 3
) -> DataFrame:
    """Per company, its k openings with most applications in the period.

    The rank filter becomes a partial WindowGroupLimit before the shuffle, so
    each map task ships at most k rows per company.
    """
    w = Window.partitionBy("company").orderBy(F.desc("applications"), F.asc("job_id"))
    return (
        _job_ranking(applicants, openings, scope)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("company", "rank", "job_id", "applications", "channel_applications",
                "channel_percent")
    )


def source_counts(applicants: DataFrame, openings: DataFrame, scope: ReportScope) -> DataFrame:
    """Per company of the openings: distinct scoped sources (NULL as 'Unknown')."""
    pairs = (
        filter_applicants(applicants, openings, scope)
        .select("job_id", source_name(F.col("source")).alias("source"))
        .distinct()
    )
    owners = _scoped_openings(openings, scope).select("job_id", "company")
    used = pairs.join(owners, "job_id").select("company", "source")
    zeros = _companies(openings, scope).select("company", F.lit(None).cast("string").alias("source"))
    return zeros.unionByName(used).groupBy("company").agg(
        F.count_distinct("source").alias("source_count"))


# Recommendation rules in report order: (code, condition over the company metrics).
# The share and speed pairs exclude each other, so each pair adds at most one code.
RECOMMENDATION_RULES = (
    ("low_channel_share", "channel_share < 20"),
    ("strong_channel_share", "channel_share > 50"),
    ("low_volume", "total < 10"),
    ("slow_to_apply", "mean_days > 14"),
    ("fast_to_apply", "mean_days < 2"),
    ("single_source", "source_count = 1"),
)
KEEP_MONITORING = "keep_monitoring"


def company_metrics(applicants: DataFrame, openings: DataFrame, scope: ReportScope) -> DataFrame:
    """One row per openings company: KPIs, mean days and source count."""
    kpis = application_kpis(applicants, openings, scope).where(F.col("company").isNotNull())
    tta = time_to_apply(applicants, openings, scope).select("company", "mean_days")
    return kpis.join(tta, "company", "left").join(
        source_counts(applicants, openings, scope), "company", "left")


def recommendation_codes(metrics: DataFrame) -> Column:
    codes = F.array_compact(F.array(*[
        F.when(F.expr(cond), F.lit(code)) for code, cond in RECOMMENDATION_RULES
    ]))
    return F.when(F.size(codes) == 0, F.array(F.lit(KEEP_MONITORING))).otherwise(codes)


def recommendations(applicants: DataFrame, openings: DataFrame, scope: ReportScope) -> DataFrame:
    """Advice codes per company by the report's fixed thresholds, numbered from 1."""
    metrics = company_metrics(applicants, openings, scope)
    return metrics.select(
        "company", "total", F.posexplode(recommendation_codes(metrics)).alias("pos", "code")
    ).select("company", (F.col("pos") + 1).cast("int").alias("position"), "code", "total")


def recent_applicants(applicants: DataFrame, channel: str, k: int = 5) -> DataFrame:
    """The k newest channel applicants (all time)."""
    return (
        applicants.where(F.col("source") == F.lit(channel))
        .orderBy(F.desc("created_at"), F.asc("applicant_id"))
        .limit(k)
        .select("applicant_id", "applicant_name", "job_id", "created_at")
    )


def integration_stats(postings: DataFrame, applicants: DataFrame, channel: str,
                      statuses: StatusSets | None = None) -> DataFrame:
    """All-time headline counts as one row."""
    s = statuses or StatusSets()
    ledger = postings.agg(
        count_where(F.col("status").isin(*s.active)).alias("posted"),
        count_where(F.col("status").isin(*s.failed)).alias("failed"),
        F.count(F.lit(1)).alias("total"),
    )
    people = applicants.agg(count_where(F.col("source") == F.lit(channel)).alias("channel_applicants"))
    return ledger.crossJoin(people)


def integration_report(
    openings: DataFrame, postings: DataFrame, applicants: DataFrame, period: Period, channel: str
) -> DataFrame:
    """Per opening created in the period and each of its ledger rows, with all-time counts.

    Applications are counted per job before the join, so duplicate ledger rows
    never multiply them.
    """
    counts = _per_job(applicants, channel)
    ledger = postings.select(
        "job_id", "posting_id", F.col("status").alias("posting_status"),
        F.col("created_at").alias("posting_created_at"), "posted_at", "error_message",
    )
    return (
        openings.where(period.contains(F.col("created_at")))
        .select("job_id", "job_title", "company", "department",
                F.col("status").alias("job_status"), F.col("created_at").alias("job_created"))
        .join(ledger, "job_id", "left")
        .join(counts, "job_id", "left")
        .select(
            "job_id", "job_title", "company", "department", "job_status", "job_created",
            "posting_id", "posting_status", "posting_created_at", "posted_at", "error_message",
            F.coalesce("total", F.lit(0)).cast("bigint").alias("applications"),
            F.coalesce("channel", F.lit(0)).cast("bigint").alias("channel_applications"),
        )
        .orderBy(F.desc("job_created"), "job_id", "posting_id")
    )


def candidate_key(email: Column) -> Column:
    """Candidate identity: e-mail lower-cased and trimmed; NULL when blank."""
    key = F.lower(F.trim(email))
    return F.when(~is_blank(key), key)


def unique_candidates_approx(applicants: DataFrame, openings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct candidates per company.

    Repeated applications to an opening go first, as hashes; each company
    then has one HyperLogLog sketch, built in parts before the shuffle.
    """
    applied = (
        applicants.select("job_id", candidate_key(F.col("email")).alias("candidate"))
        .where(F.col("candidate").isNotNull())
        .select("job_id", F.xxhash64("candidate").alias("candidate"))
        .distinct()
    )
    return (
        applied.join(openings.select("job_id", "company"), "job_id")
        .groupBy("company")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("candidate", lg_k)).cast("double").alias("candidates"))
    )


def duplicate_applicant_groups(applicants: DataFrame) -> DataFrame:
    """Stored applicants that the ingestion duplicate rule would treat as one."""
    return (
        applicants.select(
            candidate_key(F.col("email")).alias("email"), "applied_title", "applicant_id",
            "job_id", "created_at",
        )
        .where(F.col("email").isNotNull())
        .groupBy("email", "applied_title")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(F.struct("created_at", "applicant_id")).alias("first"),
            F.array_sort(F.collect_set("job_id")).alias("job_ids"),
        )
        .where(F.col("rows") >= 2)
        .select("email", "applied_title", "rows",
                F.col("first.applicant_id").alias("first_applicant_id"), "job_ids")
    )


def source_variants(applicants: DataFrame) -> DataFrame:
    """Source names that differ only by case or surrounding spaces.

    One row per stored source value whose trimmed, lower-cased form is shared
    with another stored value, with its application count, so the source
    dimension can be cleaned (reports match sources exactly).
    """
    counts = (applicants.where(F.col("source").isNotNull())
              .groupBy("source").agg(F.count(F.lit(1)).alias("applications"))
              .withColumn("normalized", F.lower(F.trim("source"))))
    shared = counts.groupBy("normalized").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") > 1)
    return counts.join(shared.select("normalized"), "normalized").select("normalized", "source", "applications")


def conversion_funnel(openings: DataFrame, views: DataFrame, applicants: DataFrame, period: Period) -> DataFrame:
    """Per company, how page views turn into applications, answered and accepted ones in the period.

    ``views`` holds partial daily counts, which add up. Both large tables are
    reduced to one row per opening before they meet the openings.
    """
    shown = views.where(F.col("day").between(date_lit(period.start), date_lit(period.end))).groupBy("job_id").agg(
        F.sum("views").alias("views"))
    applied = applicants.where(period.contains(F.col("created_at"))).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("applications"), count_where(F.col("status") != "Open").alias("answered"),
        count_where(F.col("status") == "Accepted").alias("accepted"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    rate = lambda part, whole: F.coalesce(F.try_divide(F.col(part) * 100.0, F.col(whole)), F.lit(0.0))
    return openings.select("job_id", "company").join(shown, "job_id", "left").join(applied, "job_id", "left").groupBy("company").agg(
        *[total(c) for c in ("views", "applications", "answered", "accepted")]).select(
        "*", rate("applications", "views").alias("apply_rate"), rate("answered", "applications").alias("answer_rate"),
        rate("accepted", "applications").alias("accept_rate"))
