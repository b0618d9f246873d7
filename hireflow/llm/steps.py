"""Small helpers that the corpus jobs share: written intermediate tables, batch functions, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from hireflow.sources.storage import filesystem, new_folder


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back.

    Later steps start from the table instead of repeating the work above it, also after an executor is lost."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_step(df: DataFrame, step: Callable[[DataFrame], DataFrame], name: str, compression: str = "snappy") -> DataFrame:
    """`saved` for the result of a step that reads `df` more than once: `df` has a table of its own only until then."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    result = saved(step(df.sparkSession.read.schema(df.schema).parquet(path)), name, compression)
    files, folder = filesystem(df.sparkSession, path)
    files.delete(folder, True)
    return result


def map_batches(df: DataFrame, job: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], schema: str) -> DataFrame:
    """Run `job` over each partition; it yields columns by name, which become rows of `schema`."""
    kind: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in job(batches):
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c := columns[f.name], pa.Array) and c.type == f.type
                 else c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, kind)


#: Each level splits the keys of the one above into at most so many parts.
_FANOUT = 4096


def running_total(df: DataFrame, group: list[str], key: Column, order: list[str], amount: str, total: str) -> DataFrame:
    """Add `total`: the sum of `amount` over the rows of a group that come before this one.

    Rows are ordered by `key`, an evenly spread non-negative 62-bit hash, and then by `order`. Sums of 4096
    times 4096 ranges of hashes are totalled first, so a group is never in one task: a window holds at most
    4096 sums, or the rows of one small range."""
    cells = df.withColumns({"_key": key}).withColumns({
        "_high": F.shiftright("_key", 50), "_low": F.shiftright("_key", 38).bitwiseAND(_FANOUT - 1)})
    sums = cells.groupBy(*group, "_high", "_low").agg(F.sum(amount).alias("_sum"))
    before = lambda keys, by: F.coalesce(
        F.sum("_sum").over(Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    high = sums.groupBy(*group, "_high").agg(F.sum("_sum").alias("_sum"))
    high = high.select(*group, "_high", before(group, "_high").alias("_from_high"))
    low = sums.select(*group, "_high", "_low", before([*group, "_high"], "_low").alias("_from_low"))
    same = lambda a, b, keys: [a[k].eqNullSafe(b[k]) for k in keys]
    starts = low.join(high, same(low, high, [*group, "_high"])).select(
        *[low[k] for k in [*group, "_high", "_low"]], (F.col("_from_high") + F.col("_from_low")).alias("_start"))
    rows = Window.partitionBy(*group, "_high", "_low").orderBy("_key", *order).rowsBetween(Window.unboundedPreceding, -1)
    inner = cells.withColumn("_inner", F.coalesce(F.sum(amount).over(rows), F.lit(0)))
    return inner.join(starts, same(inner, starts, [*group, "_high", "_low"])).select(
        *[inner[c] for c in df.columns], (F.col("_start") + F.col("_inner")).alias(total))
