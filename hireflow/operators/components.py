"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.sources.storage import new_folder, write_snapshot


def _stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder, so that the next round doesn't repeat the ones before it."""
    path = write_snapshot(df, new_folder(df.sparkSession, "components"), "edges")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest node around: of each node the larger ones, or the smaller ones and itself.

    The smallest neighbour is a grouped minimum and is joined back, so a node with very many neighbours is
    split over tasks like any other large join key."""
    ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = ways.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    hung = ways.join(least, F.col("a") == F.col("node"))
    if large:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select(F.col("node").alias("a"), F.col("m").alias("b"))).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of `edges` (a and b, of one type): node, component (its smallest node).

    Alternates large-star and small-star steps until the edges stay as they are; the number of rounds grows
    with the logarithm of the longest path. No edges give no rows. Only a row count and a checksum reach the
    driver."""
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct())
    before, after = None, mark(edges)
    while before != after:
        edges = _stored(_star(_star(edges, True), False))
        before, after = after, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
