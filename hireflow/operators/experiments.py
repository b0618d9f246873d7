"""A/B tests of job adverts: validation, variant openings, metrics, the
goodness-of-fit chi-square verdict, conclusions and winner promotion."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.columns import is_blank

VARIANT_A = "Variant A"
VARIANT_B = "Variant B"
NO_DIFFERENCE = "No Significant Difference"
CHI2_CRITICAL = 3.84  # 95% critical value of chi-square with one degree of freedom
DEFAULT_VIEWS = 100


def _base_exists(campaigns: DataFrame, openings: DataFrame) -> DataFrame:
    bases = openings.select(F.col("job_id").alias("base_job_id"), F.lit(True).alias("base_exists"),
                            F.col("job_title").alias("base_title"),
                            F.col("description").alias("base_description"))
    return campaigns.join(bases, "base_job_id", "left").withColumn(
        "base_exists", F.coalesce("base_exists", F.lit(False)))


# Validation rules in report order: (rule, violated when).
def _rules() -> list[tuple[str, Column]]:
    return [
        ("dates", F.col("start_date") >= F.col("end_date")),
        ("split", (F.col("traffic_split") < 10) | (F.col("traffic_split") > 90)),
        ("same_title", (F.col("test_variable") == "Job Title") & F.col("a_title").eqNullSafe(F.col("b_title"))),
        ("same_description", (F.col("test_variable") == "Job Description")
         & F.col("a_description").eqNullSafe(F.col("b_description"))),
        ("no_base", ~F.col("base_exists")),
    ]


def validate_campaigns(campaigns: DataFrame, openings: DataFrame) -> DataFrame:
    """One row per campaign and violated configuration rule."""
    c = _base_exists(campaigns, openings)
    flags = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule))
                                      for rule, cond in _rules()]))
    return c.select("campaign_id", F.explode(flags).alias("rule"))


def default_variants(campaigns: DataFrame, openings: DataFrame) -> DataFrame:
    """Fill an empty variant A from the base opening, then an empty B title."""
    c = _base_exists(campaigns, openings)
    fill = F.col("base_exists") & is_blank(F.col("a_title"))
    values = {
        "a_title": F.when(fill, F.col("base_title")).otherwise(F.col("a_title")),
        "a_description": F.when(fill, F.col("base_description")).otherwise(F.col("a_description")),
        "b_title": F.when(fill & is_blank(F.col("b_title")),
                          F.concat(F.col("base_title"), F.lit(" (Variant B)"))).otherwise(F.col("b_title")),
    }
    return c.select(*[values.get(col, F.col(col)).alias(col) for col in campaigns.columns])


def campaign_transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Campaigns whose status changed to Active (launch) or Completed (complete)."""
    prev = previous.select("campaign_id", F.col("status").alias("prev_status"))
    j = current.select("campaign_id", "status").join(prev, "campaign_id", "left")
    changed = ~F.col("status").eqNullSafe(F.col("prev_status"))
    action = F.when(F.col("status") == "Active", F.lit("launch")).when(F.col("status") == "Completed",
                                                                       F.lit("complete"))
    return j.where(changed & action.isNotNull()).select("campaign_id", action.alias("action"))


def launchable(campaigns: DataFrame, openings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(campaigns to launch, rejected campaigns): Active, no variants yet, base exists or not."""
    c = _base_exists(campaigns, openings).where((F.col("status") == "Active") & F.col("a_job_id").isNull())
    ok = c.where("base_exists").select(*campaigns.columns)
    rejected = c.where(~F.col("base_exists")).select(
        "campaign_id", F.lit("Base job opening not found").alias("reason"))
    return ok, rejected


def variant_job_id(campaign_id: Column, label: Column) -> Column:
    """Id of a campaign's variant opening; derived, so reruns reuse it."""
    return F.concat(F.lit("HR-OPN-AB-"), campaign_id, F.lit("-"), label)


def spawn_variants(campaigns: DataFrame, openings: DataFrame) -> DataFrame:
    """Two variant openings per launched campaign, copying the base opening.

    Returned rows carry every openings column plus base_job_id.
    """
    base = openings.alias("b")
    j = campaigns.alias("c").join(base, F.col("c.base_job_id") == F.col("b.job_id"))
    variants = F.array(
        F.struct(F.lit(VARIANT_A).alias("variant"), F.lit("A").alias("label"),
                 F.col("c.a_title").alias("title"), F.col("c.a_description").alias("text")),
        F.struct(F.lit(VARIANT_B).alias("variant"), F.lit("B").alias("label"),
                 F.col("c.b_title").alias("title"), F.col("c.b_description").alias("text")),
    )
    rows = j.select("c.campaign_id", "c.base_job_id", *[F.col(f"b.{c}") for c in openings.columns
                                                         if c not in ("campaign_id", "variant")],
                    F.inline(variants))
    out_cols = []
    for c in openings.columns:
        if c == "job_id":
            out_cols.append(variant_job_id(F.col("campaign_id"), F.col("label")).alias(c))
        elif c == "job_title":
            out_cols.append(F.col("title").alias(c))
        elif c == "description":
            out_cols.append(F.col("text").alias(c))
        elif c == "post_enabled":
            out_cols.append(F.lit(True).alias(c))
        elif c == "board_job_id":
            out_cols.append(F.lit(None).cast("string").alias(c))
        else:
            out_cols.append(F.col(c))
    return rows.select(*out_cols, "base_job_id")


def record_variant_ids(campaigns: DataFrame, launched: DataFrame) -> DataFrame:
    """Campaigns with a_job_id and b_job_id set for the launched ones."""
    ids = launched.groupBy("campaign_id").agg(
        F.max(F.when(F.col("variant") == VARIANT_A, F.col("job_id"))).alias("new_a"),
        F.max(F.when(F.col("variant") == VARIANT_B, F.col("job_id"))).alias("new_b"))
    j = campaigns.join(ids, "campaign_id", "left")
    return j.select(*[
        F.coalesce("new_a", "a_job_id").alias(c) if c == "a_job_id"
        else F.coalesce("new_b", "b_job_id").alias(c) if c == "b_job_id" else F.col(c)
        for c in campaigns.columns
    ])


def variant_metrics(campaigns: DataFrame, applicants: DataFrame, views: DataFrame | None = None) -> DataFrame:
    """Applications, views and rate per campaign and variant within the test dates.

    Only applicants of variant openings are counted, and per (job, day) first,
    so the range join sees one row per variant opening and day.
    """
    variants = campaigns.select(
        "campaign_id", "start_date", "end_date",
        F.inline(F.array(
            F.struct(F.lit("A").alias("variant"), F.col("a_job_id").alias("job_id")),
            F.struct(F.lit("B").alias("variant"), F.col("b_job_id").alias("job_id")),
        )),
    )
    day = F.coalesce(F.col("application_date"), F.to_date("created_at"))
    tested = variants.where(F.col("job_id").isNotNull()).select("job_id").distinct()
    per_day = applicants.join(tested, "job_id", "left_semi").groupBy("job_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    hits = variants.alias("v").join(
        per_day.alias("a"),
        (F.col("v.job_id") == F.col("a.job_id")) & F.col("a.day").between(F.col("v.start_date"), F.col("v.end_date")),
        "left",
    ).groupBy("v.campaign_id", "v.variant", "v.job_id").agg(F.coalesce(F.sum("a.n"), F.lit(0)).alias("applications"))
    if views is not None:
        hits = hits.join(views.select("job_id", F.col("views").alias("stored_views")), "job_id", "left")
        shown = F.coalesce(F.col("stored_views"), F.lit(DEFAULT_VIEWS))
    else:
        shown = F.lit(DEFAULT_VIEWS)
    has_job = F.col("job_id").isNotNull()
    v = F.when(has_job, shown).otherwise(F.lit(0)).cast("bigint")
    a = F.when(has_job, F.col("applications")).otherwise(F.lit(0)).cast("bigint")
    return hits.select("campaign_id", "variant", "job_id", a.alias("applications"), v.alias("views")).withColumn(
        "rate", F.coalesce(F.try_divide(F.col("applications") * 100.0, F.col("views")), F.lit(0.0)))


def paired_metrics(metrics: DataFrame) -> DataFrame:
    """One row per campaign with both variants' applications, views and rates."""
    pick = lambda col, v: F.max(F.when(F.col("variant") == v, F.col(col)))
    return metrics.groupBy("campaign_id").agg(
        pick("applications", "A").alias("a_applications"), pick("views", "A").alias("a_views"),
        pick("rate", "A").alias("a_rate"), pick("applications", "B").alias("b_applications"),
        pick("views", "B").alias("b_views"), pick("rate", "B").alias("b_rate"),
        pick("job_id", "A").alias("a_job_id"), pick("job_id", "B").alias("b_job_id"),
    )


def significance_columns() -> list[Column]:
    """chi2, significant, confidence and winner over paired metric columns."""
    a, b = F.col("a_applications").cast("double"), F.col("b_applications").cast("double")
    va, vb = F.col("a_views").cast("double"), F.col("b_views").cast("double")
    total, views = a + b, va + vb
    exp_a = va / views * total
    exp_b = vb / views * total
    defined = (total > 0) & (views > 0) & (exp_a != 0) & (exp_b != 0)
    chi2 = F.when(defined, F.pow(a - exp_a, 2) / exp_a + F.pow(b - exp_b, 2) / exp_b)
    significant = F.coalesce(chi2 > F.lit(CHI2_CRITICAL), F.lit(False))
    confidence = F.when(significant, F.lit(95.0)).when(defined, chi2 / F.lit(CHI2_CRITICAL) * 95.0).otherwise(F.lit(0.0))
    winner = F.when(significant, F.when(F.col("a_rate") > F.col("b_rate"), F.lit(VARIANT_A))
                    .otherwise(F.lit(VARIANT_B))).otherwise(F.lit(NO_DIFFERENCE))
    return [chi2.alias("chi2"), significant.alias("significant"), confidence.alias("confidence"),
            winner.alias("winner")]


def ab_significance(metrics: DataFrame) -> DataFrame:
    """Goodness-of-fit chi-square verdict per campaign (not a test of independence)."""
    return paired_metrics(metrics).select("*", *significance_columns())


def conclusion_columns() -> list[Column]:
    has_winner = F.col("winner").isin(VARIANT_A, VARIANT_B)
    gap = F.when(has_winner, F.abs(F.col("a_rate") - F.col("b_rate")))
    advice = (F.when(F.col("winner") == VARIANT_A, F.lit("use_variant_a"))
              .when(F.col("winner") == VARIANT_B, F.lit("use_variant_b"))
              .otherwise(F.lit("test_other_variables")))
    return [gap.alias("gap"), advice.alias("advice"), (~F.col("significant")).alias("caution")]


def ab_conclusions(campaigns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per-campaign summary: period, variable, both results, winner, gap and advice."""
    v = verdicts.select("campaign_id", "a_applications", "a_rate", "b_applications", "b_rate", "winner",
                        "confidence", "significant")
    j = campaigns.select("campaign_id", "test_name", "start_date", "end_date", "test_variable", "a_title",
                         "b_title").join(v, "campaign_id")
    return j.select(
        "campaign_id", "test_name", "start_date", "end_date", "test_variable", "a_title", "b_title",
        "a_applications", "a_rate", "b_applications", "b_rate", "winner", "confidence",
        *conclusion_columns(),
    )


def promote_winners(verdicts: DataFrame, openings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, promoted openings): copy each winning variant as '<title> (Optimized)'."""
    win_id = (F.when(F.col("winner") == VARIANT_A, F.col("a_job_id"))
              .when(F.col("winner") == VARIANT_B, F.col("b_job_id")))
    w = verdicts.select("campaign_id", win_id.alias("source_job_id")).alias("w")
    src = openings.alias("o")
    j = w.join(src, F.col("w.source_job_id") == F.col("o.job_id"), "left")
    promoted = F.col("o.job_id").isNotNull()
    outcomes = j.select(
        F.col("w.campaign_id").alias("campaign_id"), promoted.alias("promoted"),
        F.when(promoted, F.col("source_job_id")).alias("source_job_id"),
        F.when(promoted, F.concat(F.col("o.job_title"), F.lit(" (Optimized)"))).alias("job_title"),
        F.when(promoted, F.col("o.company")).alias("company"),
    )
    copies = j.where(promoted).select(*[
        F.concat(F.col("w.campaign_id"), F.lit("-OPT")).alias(c) if c == "job_id"
        else F.concat(F.col("o.job_title"), F.lit(" (Optimized)")).alias(c) if c == "job_title"
        else F.lit(None).cast("string").alias(c) if c in ("campaign_id", "variant", "board_job_id")
        else F.col(f"o.{c}").alias(c)
        for c in openings.columns
    ])
    return outcomes, copies


def traffic_split_check(campaigns: DataFrame, views: DataFrame) -> DataFrame:
    """Each variant's share of page views within the test dates against the configured split.

    ``views`` holds partial daily counts per opening, which add up. Two rows
    per campaign. mismatch flags tests whose traffic a goodness-of-fit
    chi-square finds too far from the split; at a split outside 1..99, where
    it isn't defined, any difference counts.
    """
    variants = campaigns.select("campaign_id", "start_date", "end_date", F.explode(F.array("a_job_id", "b_job_id")).alias("job_id")).where(
        F.col("job_id").isNotNull()).distinct()
    daily = views.join(variants.select("job_id").distinct(), "job_id", "left_semi").groupBy("job_id", "day").agg(
        F.sum("views").alias("n"))
    shown = variants.join(daily, "job_id").where(F.col("day").between(F.col("start_date"), F.col("end_date"))).groupBy(
        "campaign_id", "job_id").agg(F.sum("n").alias("n"))
    per_test = shown.groupBy("campaign_id").agg(F.map_from_entries(F.collect_list(F.struct("job_id", "n"))).alias("shown"))
    seen = lambda job: F.coalesce(F.try_element_at("shown", F.col(job)), F.lit(0)).cast("bigint")
    tests = campaigns.join(per_test, "campaign_id", "left").select(
        "campaign_id", "a_job_id", "b_job_id", "traffic_split", seen("a_job_id").alias("a"), seen("b_job_id").alias("b"))
    total = F.col("a") + F.col("b")
    expected = total * F.col("traffic_split") / 100
    distance = F.pow(F.col("a") - expected, 2)
    chi2 = F.when((total > 0) & F.col("traffic_split").between(1, 99), distance / expected + distance / (total - expected))
    side = lambda label, job, n, split: F.struct(
        F.lit(label).alias("variant"), F.col(job).alias("job_id"), F.col(n).alias("views"),
        F.when(total > 0, 100.0 * F.col(n) / total).alias("share"), split.cast("int").alias("configured"))
    return tests.select("campaign_id", chi2.alias("chi2"), F.when(total == 0, F.lit(False)).otherwise(F.coalesce(
        chi2 > F.lit(CHI2_CRITICAL), 100 * F.col("a") != F.col("traffic_split") * total)).alias("mismatch"), F.inline(F.array(
            side("A", "a_job_id", "a", F.col("traffic_split")), side("B", "b_job_id", "b", 100 - F.col("traffic_split"))))).select(
        "campaign_id", "variant", "job_id", "views", "share", "configured", "chi2", "mismatch")


def measured_metrics(campaigns: DataFrame, applicants: DataFrame, views: DataFrame) -> DataFrame:
    """variant_metrics with the page views counted within each test's own dates."""
    shown = traffic_split_check(campaigns, views).select("campaign_id", "variant", "views")
    return variant_metrics(campaigns, applicants).drop("views", "rate").join(shown, ["campaign_id", "variant"]).withColumn(
        "rate", F.coalesce(F.try_divide(F.col("applications") * 100.0, F.col("views")), F.lit(0.0)))


STOP_EVIDENCE = math.log(20)  # a false alarm in at most one of twenty tests, however often it is looked at


def sequential_ab_verdicts(campaigns: DataFrame, applicants: DataFrame, views: DataFrame) -> DataFrame:
    """The first day on which each A/B test could have stopped with a reliable winner.

    Every day on which both variants were viewed adds variant A's applications
    beyond its share of that day's views to a running sum. The evidence is a
    mixture likelihood ratio of that sum against no difference, which stays
    valid at every look, so a test may be watched daily and stopped at once.
    Views and applications are summed per opening and day before they meet the
    campaigns. Without a day to stop, the numbers are those of the last day.
    """
    day = F.coalesce(F.col("application_date"), F.to_date("created_at"))
    variants = campaigns.select("campaign_id", "start_date", "end_date", F.inline(F.array(
        F.struct(F.lit(True).alias("is_a"), F.col("a_job_id").alias("job_id")),
        F.struct(F.lit(False).alias("is_a"), F.col("b_job_id").alias("job_id"))))).where(F.col("job_id").isNotNull())
    tested = variants.select("job_id").distinct()
    daily = (views.select("job_id", "day", "views", F.lit(0).alias("applications"))
             .unionByName(applicants.select("job_id", day.alias("day"), F.lit(0).alias("views"), F.lit(1).alias("applications")))
             .join(tested, "job_id", "left_semi").groupBy("job_id", "day").agg(F.sum("views").alias("views"), F.sum("applications").alias("applications")))
    of = lambda side, column: F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0))
    a, b = F.col("is_a"), ~F.col("is_a")
    both = variants.join(daily, "job_id").where(F.col("day").between(F.col("start_date"), F.col("end_date"))).groupBy("campaign_id", "day").agg(
        of(a, "views").alias("a_views"), of(b, "views").alias("b_views"), of(a, "applications").alias("a"), of(b, "applications").alias("b")
    ).where("a_views > 0 and b_views > 0")
    upto = Window.partitionBy("campaign_id").orderBy("day")
    expected = (F.col("a") + F.col("b")) * F.col("a_views") / (F.col("a_views") + F.col("b_views"))
    sums = both.select("campaign_id", "day", F.sum(F.col("a") + F.col("b")).over(upto).alias("n"), F.sum(F.col("a") - expected).over(upto).alias("lead"))
    looks = sums.withColumn("evidence", F.col("lead") ** 2 / (2 + F.col("n") / 2) - F.log(1 + F.col("n") / 4) / 2)
    look = F.struct("day", "n", "lead", "evidence")
    stops = F.col("evidence") >= STOP_EVIDENCE
    ends = looks.groupBy("campaign_id").agg(F.min(F.when(stops, look)).alias("stop"), F.max(look).alias("last"))
    shown = F.coalesce("stop", "last")
    return campaigns.select("campaign_id").join(ends, "campaign_id", "left").select(
        "campaign_id", F.col("stop.day").alias("stop_day"),
        F.when(F.col("stop").isNull(), NO_DIFFERENCE).when(F.col("stop.lead") > 0, VARIANT_A).otherwise(VARIANT_B).alias("winner"),
        F.coalesce(shown["n"], F.lit(0)).cast("bigint").alias("applications"), F.coalesce(shown["evidence"], F.lit(0.0)).alias("log_evidence"))
