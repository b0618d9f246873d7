"""Typed scans of the stored entity tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireflow.schemas import schema as declared_schema


class SchemaMismatch(ValueError):
    """A stored file's column types differ from the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema (no inference pass)."""
    return spark.read.schema(declared_schema(name)).parquet(table_path(base_dir, name))


def check_schema(actual: StructType, expected: StructType) -> None:
    """Fail when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def load_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Iterable[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Typed scan: check the stored schema first, then select and filter.

    The check merges the footers of every file (a distributed metadata job),
    so one file stored with other types is enough to fail. The column list
    and the filter reach the Parquet scan as ReadSchema and PushedFilters.
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as err:
        raise SchemaMismatch(f"files under {path} disagree on column types: {err}") from err
    check_schema(stored, schema)
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df
