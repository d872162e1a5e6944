"""Reports over the star tables after the daily star load has applied every load.

Facts are aggregated before they meet a dimension wherever the result allows,
so that the popular product or company (a tenth of all facts) is folded by
map-side partial aggregation instead of crowding one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapfold.functions.keys import is_key_text, read_key
from snapfold.plans.product_history import as_of_instants, valid_versions_at
from snapfold.plans.products import history
from snapfold.plans.runs import scd2_run, star_run
from snapfold.plans.star import landed_loads, read_table
from snapfold.sources.landed import read_objects
from snapfold.specs import LINE_ITEMS


def _star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    wh = star_run(spark, root)
    names = ("dim_contacts", "dim_companies", "dim_deals", "dim_products", "fact_line_items")
    return {n: read_table(wh, n) for n in names}


def line_item_wide(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with its deal's contact email, company name and the product."""
    t = _star(spark, root)
    f = t["fact_line_items"]
    deals = t["dim_deals"].select(F.col("deal_id").alias("_d"), "contact_id", "company_id")
    contacts = t["dim_contacts"].select(F.col("contact_id").alias("_c"), "email")
    companies = t["dim_companies"].select(F.col("company_id").alias("_co"), F.col("name").alias("company_name"))
    products = t["dim_products"].select(F.col("product_id").alias("_p"), F.col("name").alias("product_name"), "price")
    return (
        f.join(deals, f["deal_id"] == deals["_d"], "left")
        .join(contacts, F.col("contact_id") == contacts["_c"], "left")
        .join(companies, F.col("company_id") == companies["_co"], "left")
        .join(products, f["product_id"] == products["_p"], "left")
        .select(
            "line_item_id", "deal_id", "contact_id", "email", "company_id", "company_name", "product_id",
            "product_name", "quantity", "price",
            (F.col("quantity").cast("double") * F.col("price").cast("double")).alias("amount"),
        )
    )


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Line items, quantity and revenue per product."""
    t = _star(spark, root)
    per_product = (
        t["fact_line_items"]
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("line_items"), F.sum("quantity").alias("quantity"))
    )
    products = t["dim_products"].select("product_id", "name", "price")
    # quantity * price summed per row equals price * summed quantity: both are exact in double.
    return per_product.join(products, "product_id", "left").select(
        "product_id", "name", "line_items", F.col("quantity").cast("bigint"),
        (F.col("quantity").cast("double") * F.col("price").cast("double")).alias("revenue"),
    )


def revenue_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Line items, quantity and revenue per company, through each fact's deal."""
    t = _star(spark, root)
    deals = t["dim_deals"].select("deal_id", "company_id")
    per_pair = (
        t["fact_line_items"]
        .join(deals, "deal_id")
        .filter(F.col("company_id").isNotNull())
        .groupBy("company_id", "product_id")
        .agg(F.count("*").alias("n"), F.sum("quantity").alias("q"))
    )
    products = t["dim_products"].select("product_id", "price")
    per_company = (
        per_pair.join(products, "product_id", "left")
        .groupBy("company_id")
        .agg(
            F.sum("n").alias("line_items"),
            F.sum("q").cast("bigint").alias("quantity"),
            F.sum(F.when(F.col("product_id").isNotNull(), F.col("q").cast("double") * F.col("price").cast("double"))).alias("revenue"),
        )
    )
    names = t["dim_companies"].select("company_id", "name")
    return per_company.join(names, "company_id", "left").select("company_id", "name", F.col("line_items").cast("bigint"), "quantity", "revenue")


def top_products_by_quantity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k products with the largest total quantity (a top-k report)."""
    t = _star(spark, root)
    totals = (
        t["fact_line_items"]
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    order = [F.col("quantity").desc_nulls_last(), F.col("product_id").asc()]
    top = totals.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "quantity")


def deals_per_company(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    return (
        t["dim_deals"]
        .filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count("*").alias("deals"), F.count_distinct("contact_id").alias("contacts"))
    )


def deals_per_contact(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    counts = t["dim_deals"].filter(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(F.count("*").alias("deals"))
    return t["dim_contacts"].select("contact_id").join(counts, "contact_id", "left").select(
        "contact_id", F.coalesce(F.col("deals"), F.lit(0)).cast("bigint").alias("deals")
    )


def deals_without_line_items(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    used = t["fact_line_items"].select("deal_id").filter(F.col("deal_id").isNotNull()).distinct()
    return t["dim_deals"].join(used, "deal_id", "left_anti").select("deal_id", "contact_id", "company_id")


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    t = _star(spark, root)
    used = t["fact_line_items"].select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return t["dim_products"].join(used, "product_id", "left_anti").select("product_id", "name", "price")


def normalized_email(email):
    """Email without surrounding white space (Unicode) and in lower case."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def contact_email_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Email addresses held by two or more contacts, ignoring case and surrounding spaces."""
    t = _star(spark, root)
    emails = t["dim_contacts"].select("contact_id", normalized_email(F.col("email")).alias("email_norm"))
    return (
        emails.filter(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
        .groupBy("email_norm")
        .agg(F.count("*").alias("contacts"), F.array_sort(F.collect_list("contact_id")).alias("contact_ids"))
        .filter(F.col("contacts") >= 2)
    )


def line_item_price_at_first_load(spark: SparkSession, root: str) -> DataFrame:
    """As-of join: each line item's product price when the line item was first sent.

    The history is expanded to one row per (product, load instant) at which a
    version is valid, so the as-of lookup becomes an equi join on
    (product_id, first load).
    """
    t = _star(spark, root)
    h = history(scd2_run(spark, root))
    loads = landed_loads(spark, root)
    instants = as_of_instants(loads)
    load_of = F.create_map(*[x for n, ts in zip(loads, instants) for x in (F.lit(ts.isoformat(sep=" ")), F.lit(n))])
    prices = valid_versions_at(h, instants).select(
        F.col("product_id").alias("_p"), load_of[F.col("as_of").cast("string")].alias("_load"), F.col("price").alias("price_then")
    )
    first = (
        read_objects(spark, root, LINE_ITEMS)
        .filter(is_key_text(F.col("id")))
        .groupBy(read_key(F.col("id")).alias("line_item_id"))
        .agg(F.min("load_no").alias("first_load"))
    )
    facts = t["fact_line_items"].filter(F.col("product_id").isNotNull()).join(first, "line_item_id", "left")
    return facts.join(
        prices, (facts["product_id"] == prices["_p"]) & (facts["first_load"] == prices["_load"]), "left"
    ).select("line_item_id", "first_load", "product_id", "price_then")


def approx_quantity_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of quantity per product (mergeable sketches)."""
    t = _star(spark, root)
    q = F.percentile_approx("quantity", [0.5, 0.95], accuracy)
    return (
        t["fact_line_items"]
        .filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("rows_counted"), q.alias("_q"))
        .select("product_id", "rows_counted", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )
