"""Restaurant order-line analyses.

Input: one row per order line (order_id, quantity, item_name,
choice_description, item_price as text such as '$8.75 '). A line's revenue is
quantity * item_price; a line whose price cannot be read has no revenue and is
skipped by sums. Item names are compared as exact text, so case and spacing
variants are different items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.functions.scalars import parse_currency, parse_number, trim_space
from cleanlens.operators.ranking import top_k
from cleanlens.sources.files import read_text_or_parquet, table_path
from cleanlens.sources.quoted import read_quoted_text

# The six drinks whose revenue the beverage report lists.
BEVERAGES = (
    "Canned Soda",
    "Canned Soft Drink",
    "Izze",
    "Nantucket Nectar",
    "6 Pack Soft Drink",
    "Bottled Water",
)


def _typed(raw: DataFrame, name: str, dtype: str):
    """Text columns (from TSV) are read leniently; typed columns are cast."""
    c = F.col(name)
    if dict(raw.dtypes)[name] == "string":
        c = parse_number(c, dtype)
    return c.cast(dtype).alias(name)


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Types the raw columns and parses the text price into a double."""
    return raw.select(
        _typed(raw, "order_id", "bigint"),
        _typed(raw, "quantity", "int"),
        F.col("item_name"),
        F.col("choice_description"),
        parse_currency("item_price").alias("item_price"),
    )


def load_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Order lines from a headed tab-separated file (by extension) or a Parquet table."""
    return parse_order_lines(read_text_or_parquet(spark, path, sep="\t"))


def ingest_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Order lines from tab-separated text of any size, whose quoted fields may hold tabs, quotes and line breaks."""
    return parse_order_lines(read_quoted_text(spark, path, sep="\t"))


def _revenue():
    return F.col("quantity") * F.col("item_price")


def total_revenue(lines: DataFrame) -> DataFrame:
    """Sum of line revenues; 0 when no line has a price."""
    return lines.agg(F.coalesce(F.sum(_revenue()), F.lit(0.0)).alias("total_revenue"))


def most_ordered_item(lines: DataFrame) -> DataFrame:
    """The item with the largest summed quantity (not the most lines); smallest name on ties."""
    per_item = (
        lines.filter(F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    )
    return top_k(per_item, [F.col("total_quantity").desc(), F.col("item_name").asc()], 1, rank_col=None)


def unique_items(lines: DataFrame) -> DataFrame:
    """Distinct item names, exact text."""
    return lines.agg(F.count_distinct("item_name").alias("unique_items"))


def _item_revenue(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(F.coalesce(F.sum(_revenue()), F.lit(0.0)).alias("revenue"))
    )


def top_items(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k items with the highest revenue, ties by name; rank 1..k."""
    ranked = top_k(_item_revenue(lines), [F.col("revenue").desc(), F.col("item_name").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "item_name", "revenue")


def bought_together(lines: DataFrame, min_percent: int = 1) -> DataFrame:
    """Association rules: which single item comes with which others in at least ``min_percent`` % of the orders.

    Returns antecedent (sorted), consequent, orders, support, confidence and lift
    for each item of each frequent set. Names are compared in lower case without
    outer white space; orders without a named item don't count.
    """
    item = F.lower(trim_space("item_name"))
    named = lines.select("order_id", item.alias("item")).where("item != ''")
    baskets = named.groupBy("order_id").agg(F.collect_set("item").alias("items"))
    total = baskets.count()
    least = max(1, -(-total * min_percent // 100))
    # Half an order below the least count: rounding can't shift the limit.
    model = FPGrowth(minSupport=(least - 0.5) / max(total, 1), minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("orders"),
        "support",
        "confidence",
        "lift",
    )


def avg_basket(lines: DataFrame) -> DataFrame:
    """Mean over orders of the summed quantity, and the number of orders."""
    per_order = lines.groupBy("order_id").agg(F.sum("quantity").alias("__items"))
    return per_order.agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("__items").alias("avg_items_per_order"),
    )


def beverage_revenue(lines: DataFrame, items: Sequence[str] = BEVERAGES) -> DataFrame:
    """Revenue of each listed item present (exact names), highest first."""
    per_item = (
        lines.filter(F.col("item_name").isin(list(items)))
        .groupBy("item_name")
        .agg(F.coalesce(F.sum(_revenue()), F.lit(0.0)).alias("revenue"))
    )
    # At most len(items) rows, so an unpartitioned rank is cheap.
    w = Window.orderBy(F.col("revenue").desc(), F.col("item_name").asc())
    return per_item.withColumn("rank", F.row_number().over(w).cast("int"))


def orders_report(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Loads the order lines once and answers the six order questions."""
    lines = load_order_lines(spark, path)
    return {
        "total_revenue": total_revenue(lines),
        "most_ordered_item": most_ordered_item(lines),
        "unique_items": unique_items(lines),
        "top_items": top_items(lines),
        "avg_basket": avg_basket(lines),
        "beverage_revenue": beverage_revenue(lines),
    }


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_order_lines(spark, table_path(tables_dir, "order_lines"))


def load_job(spark, tables_dir):
    return _lines(spark, tables_dir)


def bought_together_job(spark, tables_dir):
    return bought_together(_lines(spark, tables_dir))


def total_revenue_job(spark, tables_dir):
    return total_revenue(_lines(spark, tables_dir))


def most_ordered_item_job(spark, tables_dir):
    return most_ordered_item(_lines(spark, tables_dir))


def unique_items_job(spark, tables_dir):
    return unique_items(_lines(spark, tables_dir))


def top_items_job(spark, tables_dir):
    return top_items(_lines(spark, tables_dir))


def avg_basket_job(spark, tables_dir):
    return avg_basket(_lines(spark, tables_dir))


def beverage_revenue_job(spark, tables_dir):
    return beverage_revenue(_lines(spark, tables_dir))


# Reference SQL (DuckDB) for each answer, over a view named order_lines.
ORDER_LINES_SQL = r"""
SELECT CAST(order_id AS BIGINT) AS order_id, CAST(quantity AS INTEGER) AS quantity,
       item_name, choice_description,
       TRY_CAST(regexp_replace(replace(item_price, '$', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) AS item_price
FROM order_lines
"""

_WITH = f"WITH lines AS ({ORDER_LINES_SQL})\n"

TOTAL_REVENUE_SQL = _WITH + "SELECT COALESCE(SUM(quantity * item_price), 0.0) AS total_revenue FROM lines"

MOST_ORDERED_ITEM_SQL = _WITH + """
SELECT item_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM lines WHERE item_name IS NOT NULL
GROUP BY item_name ORDER BY total_quantity DESC, item_name ASC LIMIT 1
"""

UNIQUE_ITEMS_SQL = _WITH + "SELECT CAST(COUNT(DISTINCT item_name) AS BIGINT) AS unique_items FROM lines"

TOP_ITEMS_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, item_name ASC) AS INTEGER) AS rank, item_name, revenue
FROM (SELECT item_name, COALESCE(SUM(quantity * item_price), 0.0) AS revenue
      FROM lines WHERE item_name IS NOT NULL GROUP BY item_name)
ORDER BY revenue DESC, item_name ASC LIMIT 5
"""

AVG_BASKET_SQL = _WITH + """
SELECT CAST(COUNT(*) AS BIGINT) AS orders, AVG(items) AS avg_items_per_order
FROM (SELECT order_id, SUM(quantity) AS items FROM lines GROUP BY order_id)
"""

BEVERAGE_REVENUE_SQL = _WITH + """
SELECT item_name, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, item_name ASC) AS INTEGER) AS rank
FROM (SELECT item_name, COALESCE(SUM(quantity * item_price), 0.0) AS revenue
      FROM lines
      WHERE item_name IN ('Canned Soda', 'Canned Soft Drink', 'Izze', 'Nantucket Nectar',
                          '6 Pack Soft Drink', 'Bottled Water')
      GROUP BY item_name)
"""
