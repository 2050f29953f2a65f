"""Activity from stored sketches against exact counts, and co-located tables that are not shuffled."""

import pytest

from mercato.plans import activity, finance
from tests.frames import duck

EXACT = """
SELECT count(*), (SELECT count(DISTINCT customer_unique_id) FROM o JOIN customers USING (customer_id)),
       (SELECT count(DISTINCT seller_id) FROM order_items WHERE order_id IN (SELECT order_id FROM o)),
       (SELECT list(price::DOUBLE) FROM order_items WHERE order_id IN (SELECT order_id FROM o))
FROM o"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_periods_within_the_stated_error(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = activity.period_activity(spark, source).collect()
    con = duck(source)
    wanted = con.execute("SELECT count(DISTINCT date_trunc('month', t)) + count(DISTINCT date_trunc('quarter', t)) + "
                         "count(DISTINCT date_trunc('year', t)) FROM (SELECT order_purchase_timestamp AS t FROM order_headers)").fetchone()
    assert len(rows) == wanted[0] > 40
    for r in rows:
        orders, persons, sellers, prices = con.execute(
            f"WITH o AS (SELECT * FROM order_headers WHERE date_trunc('{r['period_type']}', order_purchase_timestamp) = "
            f"DATE '{r['period_start']}') {EXACT}").fetchone()
        assert r["orders"] == orders
        assert abs(r["persons"] - persons) <= 0.05 * persons and abs(r["sellers"] - sellers) <= 0.05 * sellers
        if not prices:
            assert r["price_q1"] is None and r["upper_fence"] is None
            continue
        for name, low, high in (("price_q1", 0.24, 0.74), ("price_q3", 0.74, 0.24)):
            assert sum(p <= r[name] for p in prices) >= low * len(prices)
            assert sum(p >= r[name] for p in prices) >= high * len(prices)
        assert r["upper_fence"] == r["price_q3"] + 1.5 * (r["price_q3"] - r["price_q1"])


def test_order_tables_meet_without_a_shuffle(spark, sf0001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for tables too large to broadcast
    try:
        plan = finance.payment_reconciliation(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert plan.count("SortMergeJoin") >= 5 and "Exchange" not in plan
