"""Product pairs on orders made up for the tests."""

from itertools import combinations

from shopflow.plans.baskets import product_pairs

LINES = "orderid long, productid long, numunits int"


def test_pairs_ignore_repeats_and_missing_ids(spark):
    rows = [(1, 10, 1), (1, 10, 5), (1, 20, 1), (2, 20, 1), (2, 10, 1), (3, 10, 0), (None, 30, 1), (4, None, 1), (None, 10, 1), (5, 30, 1)]
    found = product_pairs(spark.createDataFrame(rows, LINES)).collect()
    assert list(map(tuple, found)) == [(10, 20, 2, 3, 2, 2 * 4 / 6)]


def test_an_order_with_thousands_of_products_is_shared_by_several_tasks(spark):
    products = range(3000)
    rows = [(1, p, 1) for p in products] + [(2, 5, 1), (2, 7, 1)]
    found = product_pairs(spark.createDataFrame(rows, LINES), block=250)
    assert found.count() == len(products) * (len(products) - 1) // 2
    assert found.where("orders != 1").collect() == [(5, 7, 2, 2, 2, 1.0)]


def test_pairs_do_not_depend_on_the_block(spark):
    rows = [(g, (g * 7 + i * i) % 40, 1) for g in range(12) for i in range(3 * g)]
    expected = {}
    for g in range(12):
        for pair in combinations(sorted({p for order, p, _ in rows if order == g}), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for block in (3, 1000):
        found = product_pairs(spark.createDataFrame(rows, LINES), block=block).collect()
        assert {(r.product_a, r.product_b): r.orders for r in found} == expected
