import pytest

from cleanlens.plans import orders
from tests.oracle import assert_matches

CASES = [
    (orders.load_job, orders.ORDER_LINES_SQL),
    (orders.total_revenue_job, orders.TOTAL_REVENUE_SQL),
    (orders.most_ordered_item_job, orders.MOST_ORDERED_ITEM_SQL),
    (orders.unique_items_job, orders.UNIQUE_ITEMS_SQL),
    (orders.top_items_job, orders.TOP_ITEMS_SQL),
    (orders.avg_basket_job, orders.AVG_BASKET_SQL),
    (orders.beverage_revenue_job, orders.BEVERAGE_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_orders_match_sql(spark, job, sql, which):
    from tests.conftest import data_root

    tables = f"{data_root()}/{which}"
    assert_matches(job(spark, tables), tables, sql)


def test_price_parsing_and_exact_names(spark):
    raw = spark.createDataFrame(
        [
            (1, 2, "Izze", None, "$3.39 "),
            (1, 1, "izze", None, " 3.39"),
            (2, 1, "Izze ", None, "$$1.00\t"),
            (3, 4, None, None, "junk"),
        ],
        "order_id bigint, quantity int, item_name string, choice_description string, item_price string",
    )
    lines = orders.parse_order_lines(raw)
    prices = [r.item_price for r in lines.collect()]
    assert prices == [3.39, 3.39, 1.0, None]
    assert orders.unique_items(lines).first().unique_items == 3
    bev = orders.beverage_revenue(lines).collect()
    assert [(r.item_name, r.revenue, r.rank) for r in bev] == [("Izze", 6.78, 1)]
    assert orders.total_revenue(lines).first().total_revenue == pytest.approx(6.78 + 3.39 + 1.0)


def test_items_bought_together(spark):
    baskets = [["Tea", " cake", "TEA"], ["tea", "cake", "jam"], ["tea"], [None, " "], ["jam"]]
    rows = [(k, item) for k, basket in enumerate(baskets) for item in basket]
    lines = spark.createDataFrame(rows, "order_id bigint, item_name string")
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in orders.bought_together(lines, 50).collect()}
    assert found == {
        (("tea",), "cake"): (2, 0.5, pytest.approx(2 / 3), pytest.approx(4 / 3)),
        (("cake",), "tea"): (2, 0.5, 1.0, pytest.approx(4 / 3)),
    }
    assert (("cake", "jam"), "tea") in {(tuple(r.antecedent), r.consequent) for r in orders.bought_together(lines).collect()}
    assert orders.bought_together(lines.limit(0)).count() == 0
