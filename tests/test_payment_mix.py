"""Payment mix on order rows made up for the test."""

from decimal import Decimal

from shopflow.plans.orders import payment_type_mix
from shopflow.session import work_dir


def test_copies_count_once_and_corrections_in_full(spark):
    row = lambda i, state, kind, price: (i, state, kind, price)
    rows = [row(1, "MA", " visa", "1.005"), row(1, "MA", " visa", "1.005"), row(1, "MA", "VISA", "2"), row(2, "MA", " ", "N/A"),
            row(3, None, "Stra\u00dfe", "-1")]
    folder = work_dir(spark, "payments")
    spark.createDataFrame(rows, "orderid long, state string, paymenttype string, totalprice string").write.parquet(folder + "/shop_orders.parquet")
    found = {tuple(r) for r in payment_type_mix(spark, folder).collect()}
    assert found == {("MA", "VISA", 1, Decimal("3.01")), ("MA", "unknown", 1, None), (None, "STRASSE", 1, Decimal("-1.00"))}
