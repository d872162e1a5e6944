"""Streaming upserts and alerts over a landing that grows file by file."""

import datetime as dt

from snapfold.sources.landed import PAGE_SCHEMA, object_schema
from snapfold.sources.warehouse import Warehouse
from snapfold.specs import CONTACTS, LINE_ITEMS
from snapfold.streaming import jobs


def contact(record_id, load_no, page_no, pos, id_, email):
    # Made-up contact lines for the test.
    props = [("firstname", "Ann"), ("lastname", None), ("email", email)]
    return (record_id, 1, load_no, page_no, pos, id_, props, dt.datetime(2026, 6, load_no))


def land(spark, root, rows):
    schema = object_schema(CONTACTS)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/contact_objects.parquet")


def test_contact_upsert_keeps_highest_line_across_batches_and_restarts(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    # Later line (load 2) arrives first; the lower one (load 1) must not override it.
    land(spark, landing, [contact(2, 2, 1, 0, "0101", "new@example.com")])
    jobs.run_contacts_upsert(spark, landing, state)
    land(spark, landing, [contact(1, 1, 1, 0, "101", "old@example.com"), contact(3, 1, 1, 1, "x1", "bad@example.com")])
    jobs.run_contacts_upsert(spark, landing, state)  # a restart from the checkpoint
    land(spark, landing, [contact(2, 2, 1, 0, "0101", "new@example.com"), contact(4, 2, 2, 0, "102", None)])
    jobs.run_contacts_upsert(spark, landing, state)
    wh = Warehouse(spark, f"{state}/tables", "contacts_upsert")
    rows = {int(r["contact_id"]): r["email"] for r in wh.read("dim_contacts", jobs.upsert_schema(CONTACTS)).collect()}
    assert rows == {101: "new@example.com", 102: None}
    assert len(wh.processed_loads()) == 3


def test_line_items_are_read_from_their_files_not_held_in_memory(spark, scratch, monkeypatch):
    def line(record_id, load_no, pos, id_, deals, quantity):
        # Made-up line items for the test.
        props = [("hs_product_id", "7"), ("quantity", quantity)]
        return (record_id, 1, load_no, 1, pos, id_, props, deals, ["7"], dt.datetime(2026, 6, load_no))

    def refuse(*_):
        raise AssertionError("the batch is held in memory")

    rows = [line(1, 1, 0, "01", ["5"], "2"), line(2, 2, 0, "1", ["6", "5"], "3"), line(2, 2, 0, "1", ["6", "5"], "3")]
    rows += [line(3, 2, 1, "1", ["6"], "many"), line(4, 2, 2, "2", [], "1"), line(4, 2, 2, "2", [], "1")]
    spark.createDataFrame(rows, object_schema(LINE_ITEMS)).write.parquet(f"{scratch}/landing/line_item_objects.parquet")
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(spark.range(0)), name, refuse)
    jobs.run_line_items_upsert(spark, f"{scratch}/landing", f"{scratch}/state")
    wh = Warehouse(spark, f"{scratch}/state/tables", "line_items_upsert")
    fact = wh.read("fact_line_items", jobs.upsert_schema(LINE_ITEMS)).select("line_item_id", "deal_id", "product_id", "quantity")
    assert [tuple(r) for r in fact.collect()] == [(1, 6, 7, 3)]
    assert sorted(tuple(r) for r in jobs.read_rejects(wh).collect()) == [(3, 2), (4, 2)]


def test_bad_page_alerts_are_written_once(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    t = dt.datetime(2026, 6, 1, 2)
    pages = [
        (1, "contacts", 1, 1, 200, t, True, None),
        (2, "deals", 1, 1, 500, t, True, None),
        (3, "products", 1, 1, 200, t, False, None),
        (4, "companies", 1, 1, None, t, True, None),
    ]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{landing}/crm_pages.parquet")
    jobs.run_bad_page_alerts(spark, landing, state)
    jobs.run_bad_page_alerts(spark, landing, state)
    got = sorted((r["page_id"], r["problem"]) for r in spark.read.parquet(f"{state}/alerts").collect())
    assert got == [(2, "status"), (3, "results"), (4, "status")]
