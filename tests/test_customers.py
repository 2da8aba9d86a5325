"""Retention of customers, on orders made up for the test."""

import datetime as dt

from shopflow.plans.customers import retention_cohorts


def test_cohorts_count_each_customer_once_a_month(spark):
    day = lambda y, m, d: dt.datetime(y, m, d, 23, 59)
    rows = [(1, day(2010, 11, 30)), (1, day(2010, 11, 30)), (1, day(2010, 11, 2)), (1, day(2011, 1, 1)), (2, day(2010, 11, 1)), (3, day(2011, 1, 31))]
    rows += [(None, day(2010, 1, 1)), (4, None)] + [(0, day(2010, 11, 1) + dt.timedelta(hours=i)) for i in range(2000)]  # a guest account
    found = retention_cohorts(spark.createDataFrame(rows, "customerid long, orderdate timestamp")).collect()
    first, second = dt.date(2010, 11, 1), dt.date(2011, 1, 1)
    assert sorted(map(tuple, found)) == [
        (first, 0, 3, 3, 1.0), (first, 1, 1, 3, 1 / 3), (first, 2, 2, 3, 2 / 3), (second, 0, 1, 1, 1.0)
    ]
