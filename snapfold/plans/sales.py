"""What the loaded line items say about sales: products bought together, and why revenue changed.

Both read the tables of the quarantining star load, which keeps the tables as
every load left them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from snapfold.plans.quarantine import quarantine_run
from snapfold.sources.warehouse import Warehouse
from snapfold.specs import DEALS, LINE_ITEMS, PRODUCTS, Entity

MOST_PRICE = 1e15


def basket_pairs(facts: DataFrame) -> DataFrame:
    """Pairs of products on the same deals, and how much more often than by chance (``lift``).

    A product counts once a deal; line items without a deal or a product don't count.
    """
    baskets = facts.select("deal_id", "product_id").dropna().distinct()
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    a, b = (baskets.select("deal_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "deal_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("deals"))
    for name in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"deals_{name}")), f"product_{name}")
    # The number of all baskets is a single row.
    pairs = pairs.join(F.broadcast(baskets.agg(F.count_distinct("deal_id").alias("baskets"))))
    lift = F.col("deals").cast("double") * F.col("baskets") / (F.col("deals_a").cast("double") * F.col("deals_b"))
    return pairs.select("product_a", "product_b", "deals", "deals_a", "deals_b", lift.alias("lift"))


def price_in_cents(price: Column) -> Column:
    """A stored price as a decimal with two places; 0 where it is missing, not finite or out of range."""
    price = price.cast("double")
    return F.when(F.abs(price) < MOST_PRICE, price.cast("decimal(18,2)")).otherwise(F.lit(0).cast("decimal(18,2)"))


def revenue_changes(facts: DataFrame, deals: DataFrame, products: DataFrame) -> DataFrame:
    """Each company's revenue before and after every load, and what changed it.

    The three tables hold a column ``load_no`` and all rows as each load left them.
    A line item once loaded stays, so its row before is that of the load before.
    Deals and products are merged in, as all their versions are too many to send to every executor.
    """
    items = (
        facts.join(deals.select("load_no", "deal_id", "company_id").hint("merge"), ["load_no", "deal_id"], "left")
        .join(products.select("load_no", "product_id", "price").hint("merge"), ["load_no", "product_id"], "left")
        .select(
            "load_no", "line_item_id", "company_id",
            F.coalesce("quantity", F.lit(0)).cast("decimal(11,0)").alias("quantity"), price_in_cents(F.col("price")).alias("price"),
        )
    )
    state = F.struct("company_id", "quantity", "price")
    items = items.select("load_no", state.alias("now"), F.lag(state).over(Window.partitionBy("line_item_id").orderBy("load_no")).alias("old"))
    now, old = F.col("now"), F.col("old")
    worth, before = now["quantity"] * now["price"], old["quantity"] * old["price"]
    effects = ("revenue_before", "new_items", "moved", "quantity_effect", "price_effect", "revenue_after")

    def change(company: Column, **values: Column) -> Column:
        amounts = [values.get(name, F.lit(0)).cast("decimal(38,2)").alias(name) for name in effects]
        return F.struct(company.alias("company_id"), *amounts)

    changes = (
        F.when(old.isNull(), F.array(change(now["company_id"], new_items=worth, revenue_after=worth)))
        .when(
            old["company_id"].eqNullSafe(now["company_id"]),
            F.array(change(
                now["company_id"], revenue_before=before, revenue_after=worth,
                quantity_effect=(now["quantity"] - old["quantity"]) * old["price"],
                price_effect=(now["price"] - old["price"]) * now["quantity"],
            )),
        )
        .otherwise(F.array(
            change(old["company_id"], revenue_before=before, moved=-before),
            change(now["company_id"], revenue_after=worth, moved=worth),
        ))
    )
    return items.select("load_no", F.inline(changes)).groupBy("load_no", "company_id").agg(
        *[F.sum(name).cast("decimal(38,2)").alias(name) for name in effects]
    )


def every_version(wh: Warehouse, entity: Entity) -> DataFrame:
    """The table's rows as each load left them, with the load's number."""
    schema = entity.table_schema()
    return reduce(DataFrame.unionByName, [
        wh.read(entity.dimension, schema, n).withColumn("load_no", F.lit(n)) for n in wh.versions(entity.dimension)
    ])


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    wh = quarantine_run(spark, root)
    return basket_pairs(wh.read(LINE_ITEMS.dimension, LINE_ITEMS.table_schema()))


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    wh = quarantine_run(spark, root)
    return revenue_changes(*(every_version(wh, entity) for entity in (LINE_ITEMS, DEALS, PRODUCTS)))
