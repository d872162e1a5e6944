"""Baskets, revenue changes, the downstream sync and orphans on small tables made up for the test."""

from decimal import Decimal

from snapfold.operators.checks import orphan_references
from snapfold.plans import downstream, sales
from snapfold.sources.warehouse import Warehouse
from snapfold.specs import STAR_ENTITIES

FACT = "load_no int, line_item_id int, deal_id int, product_id int, quantity int"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_products_on_the_same_deals(spark):
    items = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (4, None), (None, 1)]
    got = rows(sales.basket_pairs(spark.createDataFrame(items, "deal_id int, product_id int")), "product_a", "product_b")
    assert got == [(1, 2, 2, 2, 2, 1.5), (1, 3, 1, 2, 2, 0.75), (2, 3, 1, 2, 2, 0.75)]


def test_every_change_of_revenue_has_a_cause(spark):
    facts = [(1, 1, 1, 1, 2), (1, 2, 1, 2, None), (2, 1, 1, 1, 3), (2, 2, 1, 2, 1), (2, 3, None, 1, 1), (3, 1, 1, 1, 3), (3, 2, 1, 2, 1), (3, 3, 1, 1, 1)]
    deals = [(1, 1, 7), (2, 1, 7), (3, 1, 8)]
    products = [(1, 1, 1.125), (2, 1, 2.0), (3, 1, 2.0), (1, 2, float("nan")), (2, 2, float("inf")), (3, 2, 1.1e15)]
    got = rows(sales.revenue_changes(
        spark.createDataFrame(facts, FACT),
        spark.createDataFrame(deals, "load_no int, deal_id int, company_id int"),
        spark.createDataFrame(products, "load_no int, product_id int, price float"),
    ), "load_no", "company_id")
    expected = [
        (1, 7, "0", "2.26", "0", "0", "0", "2.26"),
        (2, None, "0", "2", "0", "0", "0", "2"),
        (2, 7, "2.26", "0", "0", "1.13", "2.61", "6"),
        (3, None, "2", "0", "-2", "0", "0", "0"),
        (3, 7, "6", "0", "-6", "0", "0", "0"),
        (3, 8, "0", "0", "8", "0", "0", "8"),
    ]
    assert got == [(n, company, *map(Decimal, amounts)) for n, company, *amounts in expected]


def test_only_changed_rows_are_sent_and_only_once(spark, scratch):
    source, copy = Warehouse(spark, f"{scratch}/source", "load"), Warehouse(spark, f"{scratch}/copy", downstream.JOB)
    source.create_tables({e.dimension: e.table_schema() for e in STAR_ENTITIES})
    products = next(e for e in STAR_ENTITIES if e.dimension == "dim_products")
    nan = float("nan")
    days = {1: [(1, "a", None, nan), (2, "b", "x", 1.0)], 2: [(1, "a", None, nan), (2, "B", None, 1.0), (3, None, None, None)]}
    for n, own in days.items():
        own = [(Decimal(key), *values) for key, *values in own]
        source.commit(n, [], source.write_all({"dim_products": spark.createDataFrame(own, products.table_schema())}, n))
        assert downstream.send_changes(source, copy) == n
        assert downstream.send_changes(source, copy) is None
    assert rows(downstream.sent_changes(copy, 1), "row_key") == [("dim_products", 1, "insert", None), ("dim_products", 2, "insert", None)]
    assert rows(downstream.sent_changes(copy, 2), "row_key") == [
        ("dim_products", 2, "update", ["description", "name"]), ("dim_products", 3, "insert", None)
    ]


def test_references_to_parents_sent_too_late_or_never(spark):
    line = "record_id long, load_no int, id string, properties array<struct<name: string, value: string>>"
    parents = spark.createDataFrame([(1, 1, "1", []), (2, 2, "02", [])], line)
    deals = [(10, 1, "5", [], ["1"], ["1"]), (11, 1, "6", [], ["2"], ["9"]), (11, 1, "6", [], ["2"], ["9"]), (12, 2, "6", [], ["2"], [])]
    deals = spark.createDataFrame(deals, f"{line}, contact_ids array<string>, company_ids array<string>")
    got = rows(orphan_references({"contacts": parents, "companies": parents, "deals": deals}), "record_id", "fk_name")
    assert got == [("deals", 1, 11, "company_id", 9), ("deals", 1, 11, "contact_id", 2)]
