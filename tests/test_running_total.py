"""The split running total equals a plain window over whole partitions (brute force)."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.operators.sales import running_total_newest_first


def random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    base = dt.datetime(2010, 1, 1)
    states = ["HOT"] * 6 + ["CA", "ny", " NY", None]
    rows = []
    for i in range(n):
        # Few distinct minutes across a few hours and days, so ties and bucket edges are common.
        when = None if rng.random() < 0.08 else base + dt.timedelta(minutes=rng.choice([0, 1, 59, 60, 61, 1439, 1440, 3000]))
        amount = None if rng.random() < 0.05 else Decimal(rng.randint(-500, 5000)) / 100
        rows.append((i, rng.choice(states), when, amount))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("unit", ["hour", "day", "minute"])
def test_split_running_total_equals_plain_window(spark, seed, unit):
    df = spark.createDataFrame(random_rows(seed), "id int, state string, d timestamp, amount decimal(10,2)")
    got = running_total_newest_first(df, "state", "d", F.col("amount"), "total", day_unit=unit)
    plain = Window.partitionBy("state").orderBy(F.col("d").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("total", F.sum("amount").over(plain))
    assert sorted((r.id, r.total) for r in got.collect()) == sorted((r.id, r.total) for r in expected.collect())


def test_undated_rows_of_one_partition_are_spread_over_tasks(spark):
    rows = spark.range(5000).selectExpr("id", "'HOT' AS state", "CAST(NULL AS TIMESTAMP) AS d", "1L AS amount")
    got = running_total_newest_first(rows, "state", "d", F.col("amount"), "total")
    assert got.agg(F.min("total"), F.max("total"), F.count("*")).first() == (5000, 5000, 5000)
