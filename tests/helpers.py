"""Small typed tables built inside tests."""

import datetime as dt

from hireflow.schemas import schema


def table(spark, name, rows):
    """A DataFrame of an entity table; columns missing from a row are NULL."""
    s = schema(name)
    full = [tuple(r.get(f.name) for f in s.fields) for r in rows]
    return spark.createDataFrame(full, s)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
