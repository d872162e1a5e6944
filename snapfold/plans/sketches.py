"""Approximate distinct counts and heavy hitters over the landed lines.

Distinct counts use HyperLogLog++ sketches, which merge map-side, so a
popular company or a large load costs one small sketch per task rather than a
shuffle of all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapfold.functions.keys import is_key_text, read_key
from snapfold.functions.props import property_value
from snapfold.plans.star_reports import normalized_email
from snapfold.sources.landed import read_objects
from snapfold.specs import CONTACTS, DEALS, LINE_ITEMS


def approx_distinct_contacts_per_company(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct contacts linked to each company by any deal line."""
    deals = read_objects(spark, root, DEALS).select("contact_ids", "company_ids")
    companies = deals.select(F.explode("company_ids").alias("company"), "contact_ids").filter(is_key_text(F.col("company")))
    pairs = companies.select(read_key(F.col("company")).alias("company_id"), F.explode_outer("contact_ids").alias("contact"))
    contact = F.when(is_key_text(F.col("contact")), read_key(F.col("contact")))
    return pairs.groupBy("company_id").agg(F.approx_count_distinct(contact, rsd).alias("approx_contacts"))


def approx_distinct_emails_per_load(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct normalized email addresses landed per load."""
    lines = read_objects(spark, root, CONTACTS)
    email = normalized_email(property_value(F.col("properties"), "email"))
    return lines.groupBy("load_no").agg(
        F.approx_count_distinct(F.when(email != "", email), rsd).alias("approx_emails")
    )


def approx_hot_products(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products referenced by at least ``min_share`` of the landed line-item lines.

    Counts are exact (a distinct count per product, aggregated map-side), so
    every listed share is the true share.
    """
    lines = read_objects(spark, root, LINE_ITEMS)
    ref = property_value(F.col("properties"), "hs_product_id")
    refs = lines.filter(is_key_text(ref)).select("record_id", read_key(ref).alias("product_id"))
    per_product = refs.groupBy("product_id").agg(F.count_distinct("record_id").alias("n"))
    total = refs.agg(F.count_distinct("record_id")).first()[0]
    if not total:
        return per_product.select("product_id", F.lit(0.0).alias("share")).limit(0)
    return per_product.select("product_id", (F.col("n") / F.lit(float(total))).alias("share")).filter(
        F.col("share") >= F.lit(min_share)
    )
