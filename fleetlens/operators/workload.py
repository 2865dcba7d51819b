"""Reads of an order-processing workload: buyers per nation, best-selling parts, top spenders.

These are the application queries a monitored database serves (and that
show up in its statement statistics), run here over customer, orders,
lineitem, part and nation tables. Each large side is aggregated on its join
key before the join, so only one row per customer or part crosses the
shuffle into the join, however many orders or line items it has; the join
strategy for the small dimension tables is left to the planner, which
broadcasts them only when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def buyers_per_nation(customers: DataFrame, orders: DataFrame, nations: DataFrame,
                      nation: str | None = None) -> DataFrame:
    """Customers with at least one order, by nation and customer name, with their order count.

    ``nation`` keeps one nation (by name); by default every nation is
    reported. Customers of a nation key with no nation row keep a NULL nation.
    """
    per_customer = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.count("o_orderkey").alias("orders"))
    named = customers.join(nations.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation")),
                           "c_nationkey", "left")
    if nation is not None:
        named = named.filter(F.col("nation") == nation)
    return (named.join(per_customer, "c_custkey").groupBy("nation", F.col("c_name").alias("customer"))
            .agg(F.sum("orders").cast("bigint").alias("orders")).filter(F.col("orders") > 0))


BUYERS_PER_NATION_SQL = """
SELECT n.n_name AS nation, c.c_name AS customer, count(o.o_orderkey)::BIGINT AS orders
FROM customer c LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN orders o ON c.c_custkey = o.o_custkey
GROUP BY n.n_name, c.c_name HAVING count(o.o_orderkey) > 0
"""


def best_sellers(parts: DataFrame, lineitems: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` part names by quantity sold; ties by name."""
    per_part = lineitems.groupBy(F.col("l_partkey").alias("p_partkey")).agg(F.sum("l_quantity").alias("quantity"))
    per_name = (parts.join(per_part, "p_partkey").groupBy(F.col("p_name").alias("part"))
                .agg(F.sum("quantity").alias("quantity")))
    return per_name.orderBy(F.col("quantity").desc(), F.col("part").asc_nulls_last()).limit(top)


BEST_SELLERS_SQL = """
SELECT p.p_name AS part, sum(l.l_quantity) AS quantity
FROM part p JOIN lineitem l ON p.p_partkey = l.l_partkey
GROUP BY p.p_name ORDER BY quantity DESC, part ASC NULLS LAST LIMIT 10
"""


def top_spenders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer with orders: order count and total spent, largest total first (a full sort)."""
    per_customer = orders.groupBy(F.col("o_custkey").alias("custkey")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("o_totalprice").alias("total_spent"))
    known = per_customer.join(customers.select(F.col("c_custkey").alias("custkey")), "custkey", "left_semi")
    return known.orderBy(F.col("total_spent").desc(), F.col("custkey").asc())


TOP_SPENDERS_SQL = """
SELECT o.o_custkey AS custkey, count(*)::BIGINT AS order_count, sum(o.o_totalprice) AS total_spent
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY o.o_custkey
"""
