"""Snapshot maintenance: upsert the opening change log into the next openings snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEPT_FROM_SNAPSHOT = ("board_job_id", "campaign_id", "variant")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per job, the change with the greatest seq (copies of one seq are one change).

    A grouped max over a struct keyed by seq: map-side partial aggregation
    keeps a job with many changes from landing whole in one task.
    """
    state = [c for c in changes.columns if c not in ("job_id",)]
    return changes.groupBy("job_id").agg(F.max(F.struct("seq", *state)).alias("c")).select("job_id", "c.*")


def merge_opening_changes(openings: DataFrame, changes: DataFrame) -> DataFrame:
    """Next openings snapshot: changed jobs take the change's state, new jobs are inserted.

    board_job_id, campaign_id and variant keep the snapshot's values (NULL
    for inserted jobs); modified_at becomes the change's changed_at.
    """
    latest = latest_changes(changes)
    o = openings.alias("o")
    n = latest.alias("n")
    j = o.join(n, F.col("o.job_id") == F.col("n.job_id"), "full_outer")
    changed = F.col("n.job_id").isNotNull()
    cols = []
    for c in openings.columns:
        if c == "job_id":
            cols.append(F.coalesce("n.job_id", "o.job_id").alias(c))
        elif c == "modified_at":
            cols.append(F.when(changed, F.col("n.changed_at")).otherwise(F.col("o.modified_at")).alias(c))
        elif c in KEPT_FROM_SNAPSHOT or c not in latest.columns:
            cols.append(F.col(f"o.{c}").alias(c))
        else:
            cols.append(F.when(changed, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    return j.select(*cols)


AUDITED_FIELDS = ("job_title", "description", "company", "department", "designation", "status", "city", "state", "country",
                  "employment_type", "experience", "currency", "lower_range", "upper_range", "post_enabled")


def opening_audit_trail(openings: DataFrame, changes: DataFrame, range_width: int = 100_000) -> DataFrame:
    """One row per change and field whose value differs from the opening's state before it.

    Changes apply in seq order; copies of a seq are one change. The state is
    carried over ranges of ``range_width`` seqs, so an opening with very many
    changes is spread over tasks. The snapshot's state is the range before all
    others; an opening that isn't in the snapshot starts from nothing.
    """
    state = F.struct(*[F.col(c).cast("string").alias(c) for c in AUDITED_FIELDS])
    rows = changes.dropDuplicates(["seq"]).select(
        "seq", "job_id", "changed_at", "origin", state.alias("new"), F.floor(F.col("seq") / range_width).alias("range"))
    stored = openings.join(changes.select("job_id"), "job_id", "left_semi").select(
        "job_id", F.lit(None).cast("bigint").alias("range"), state.alias("last"))
    ends = rows.groupBy("job_id", "range").agg(F.max_by("new", "seq").alias("last")).unionByName(stored)
    carried = ends.select("job_id", "range", F.lag("last").over(
        Window.partitionBy("job_id").orderBy(F.col("range").asc_nulls_first())).alias("carried")).where(F.col("range").isNotNull())
    before = F.lag("new").over(Window.partitionBy("job_id", "range").orderBy("seq"))
    compared = rows.withColumn("before", before).join(carried, ["job_id", "range"]).withColumn("old", F.coalesce("before", "carried"))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
                       for c in AUDITED_FIELDS])
    return compared.select("seq", "job_id", "changed_at", "origin", F.inline(
        F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"])))).select(
        "seq", "field", "job_id", "changed_at", "origin", "old_value", "new_value")


OFFERED = ("job_title", "status", "currency", "lower_range", "upper_range")


def opening_at_application(applications: DataFrame, openings: DataFrame, changes: DataFrame) -> DataFrame:
    """What each application's opening offered when it arrived, beside what it offers now.

    ``applications`` holds envelope_id, job_id and received_at. In force is the
    job's change with the greatest seq of those changed by then, else the stored
    opening. An opening's changes and applications are put in one order of time
    and the newest state is carried along, hour by hour first, so neither a busy
    opening nor one with many changes has to fit into one task, and no pairs of
    applications and changes are built. ``recorded`` is false where the state at
    that time isn't kept; ``changed_since`` tells whether any value differs now.
    """
    state = F.struct("seq", *OFFERED)
    moved = changes.dropDuplicates(["seq"]).select("job_id", F.col("changed_at").alias("at"), state.alias("state"))
    came = applications.select("job_id", F.col("received_at").alias("at"), "envelope_id")
    events = moved.unionByName(came, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at"))
    hours = events.groupBy("job_id", "hour").agg(F.max("state").alias("newest"))
    earlier = Window.partitionBy("job_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("job_id", "hour", F.max("newest").over(earlier).alias("carried"))
    # Equal times share a frame, so a change counts for applications of the same moment.
    inner = F.max("state").over(Window.partitionBy("job_id", "hour").orderBy("at"))
    met = events.withColumn("inner", inner).where(F.col("envelope_id").isNotNull()).join(carried, ["job_id", "hour"]).select(
        "envelope_id", "job_id", F.col("at").alias("received_at"), F.greatest("inner", "carried").alias("s"))
    now = merge_opening_changes(openings, changes).select("job_id", F.struct(*OFFERED).alias("now"))
    stored = openings.select("job_id", F.col("modified_at").alias("stored_at"), F.struct(*OFFERED).alias("stored"))
    known = now.join(stored, "job_id", "left")
    offered = F.when(F.col("s").isNotNull(), F.struct(*[F.col(f"s.{c}").alias(c) for c in OFFERED])).otherwise(F.col("stored"))
    rows = met.join(known, "job_id", "left").withColumn("offered", offered)
    return rows.select(
        "envelope_id", "job_id", "received_at", F.col("s.seq").alias("seq"), *[F.col(f"offered.{c}").alias(c) for c in OFFERED],
        (F.col("s").isNotNull() | F.coalesce(F.col("received_at") >= F.col("stored_at"), F.lit(False))).alias("recorded"),
        (~F.col("offered").eqNullSafe(F.col("now"))).alias("changed_since"))
