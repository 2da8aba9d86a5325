"""Stacking tables read separately into one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stack(frames: Sequence[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """Stack frames with the same columns into one, keeping repeated rows.

    Columns are matched by name and cast to ``schema`` (by default all text, which every daily
    file can hold), so files whose types were inferred differently still stack. Reading many
    files with one reader call does the same in a single scan and is preferred when possible.
    """
    if not frames:
        raise ValueError("nothing to stack")
    names = frames[0].columns
    schema = schema or T.StructType([T.StructField(n, T.StringType()) for n in names])
    aligned = [f.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in schema.fields]) for f in frames]
    return reduce(DataFrame.unionByName, aligned)
