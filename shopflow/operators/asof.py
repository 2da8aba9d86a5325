"""As-of lookups: for each row, the latest value that another row of the same key had before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    rows: DataFrame, keys: Sequence[str], at: str, names: Sequence[str], newest_first: bool = False, bucket: str = "day",
    wanted: Column | None = None,
) -> DataFrame:
    """Add ``before_<name>`` for each of ``names``: the last non-NULL value among rows with equal ``keys`` (NULL
    equals NULL) and an earlier time ``at``. With ``newest_first`` the order is reversed, so that it is the first
    value after the row. Rows of the same time don't see each other; of several values at one time, the greatest
    counts. ``at`` must not be NULL. If only some rows need the values, ``wanted`` tells which; the others are left out.

    A window over a whole key would sort all its rows in one task. So windows run over the rows of a key and a time
    ``bucket``; what earlier buckets hold comes from a table with one row for each key and bucket, whose length per
    key the calendar bounds.
    """
    sign = -1 if newest_first else 1
    wanted = F.lit(True) if wanted is None else F.coalesce(wanted, F.lit(False))
    cell = F.struct(*keys, (F.unix_micros(F.date_trunc(bucket, at)) * sign).alias("step"))
    placed = rows.withColumns({"_at": F.unix_micros(at) * sign, "_cell": cell, "_wanted": wanted})
    # Pairs of time and value: their maximum is the last value, and one value among equal times.
    values = {name: f"_value_{i}" for i, name in enumerate(names)}
    placed = placed.withColumns({pair: F.when(F.col(name).isNotNull(), F.struct("_at", F.col(name).alias("value"))) for name, pair in values.items()})
    within = Window.partitionBy("_cell").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    out = placed.select("*", *[F.max(pair).over(within).alias(f"_in{pair}") for pair in values.values()]).where("_wanted")

    last = placed.groupBy("_cell").agg(F.max("_wanted").alias("_wanted"), *[F.max(pair).alias(pair) for pair in values.values()])
    earlier = Window.partitionBy(*[f"_cell.{k}" for k in keys]).orderBy("_cell.step").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("_cell", "_wanted", *[F.max(pair).over(earlier).alias(f"_from{pair}") for pair in values.values()])
    carried = carried.where("_wanted").drop("_wanted")
    found = [F.coalesce(f"_in{pair}", f"_from{pair}")["value"].alias(f"before_{name}") for name, pair in values.items()]
    # Keys and values are taken from the cell and the pairs, so that no row carries them twice.
    held = {k: F.col("_cell")[k] for k in keys} | {name: F.col(pair)["value"] for name, pair in values.items() if name != at}
    return out.join(carried, "_cell").select(*[held.get(c, F.col(f"`{c}`")).alias(c) for c in rows.columns], *found)
