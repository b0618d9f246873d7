"""Mix documents of several sources to target weights, exactly to the word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.llm.steps import running_total

#: A word is a run of characters other than space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of the text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: list[float], epochs: float) -> DataFrame:
    """Targets that share the total size of all sources by weight.

    Takes source and source_size, one row per source, and adds target. Sources in code-point order, null last,
    get the weights in turn. A target above `epochs` times its source's size stops there, and what is left
    over is shared again by weight among the others. A source's ratio of size to weight decides whether it is
    stopped: with sources in that order the stopped ones come first, so running totals give the level at
    which all stops agree, without repeated sharing. The windows hold one row per source; documents are
    never in them."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("_weight", weight).withColumn("_full", F.col("source_size") * float(epochs))
    upto = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").isNull(), "source")
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    onward = upto.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("_weight").over(onward))
    rows = rows.withColumn("_open", F.col("_level") * F.col("_weight") < F.col("_full"))
    level = F.max(F.when(F.col("_open"), F.col("_level"))).over(everything)
    return rows.withColumn("target", F.coalesce(F.least("_full", level * F.col("_weight")), F.col("_full"))).select(
        "source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: list[float], epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Decide how much of each document a mix takes, so that each source meets its target.

    Takes doc_id, text and source of `docs` and returns a row per document: doc_id, source, size (words),
    source_size, target and taken (words the mix takes, repeats counted). Documents of a source are ordered by
    a hash of seed and doc_id; a running total of sizes cuts the order at the target. A target above the
    source's size takes every document once or twice in full before the cut. The document at the cut is taken
    in part, so the sum of `taken` is the target rounded down. Null, empty and blank texts have size 0 and
    take nothing; null sources are one source; rows with equal doc_id are ordered by size. The same input and
    seed give the same mix."""
    rows = docs.select("doc_id", "source", word_count().alias("size"))
    sizes = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 2)
    placed = running_total(rows, ["source"], key, ["doc_id", "size"], "size", "_before")
    sizes = sizes.withColumnRenamed("source", "_source")
    budget = F.floor(F.col("target") + 1e-6)
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return placed.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], epochs: float = 3.0) -> DataFrame:
    """`docs` as the mix takes them: a row for each time that a document is taken.

    Texts stay whole: the document at a source's cut is taken once more if at least half of it is in."""
    copies = mix_sources(docs, weights, epochs).where("taken > 0").groupBy("doc_id").agg(
        F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies")).withColumnRenamed("doc_id", "_id")
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).where("_copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])
