"""Raw JSON responses read into the landed tables, stage moves, and contact history beside a quarantine."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from snapfold.plans.context import snapshot_time
from snapfold.plans.json_loads import apply_daily_load, daily_load_from_json
from snapfold.plans.quarantine import JOB, apply_quarantine_load, contact_history, quarantined_lines, star_load_quarantine
from snapfold.sources.landed import object_schema, read_objects, read_pages, table_path
from snapfold.sources.responses import RESPONSES_TABLE, RESPONSE_SCHEMA, land_responses, parse_responses, read_responses
from snapfold.sources.spool import Spool
from snapfold.sources.warehouse import Warehouse
from snapfold.specs import DEALS, LINE_ITEMS, STAR_ENTITIES
from tables import data_dir


def responses(spark, *bodies):
    # Made-up responses for the tests: (entity, load, body).
    rows = [(i, entity, load, i, 200, dt.datetime(2026, 6, load), body) for i, (entity, load, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_only_a_whole_object_with_a_list_has_results(spark):
    good = ['{"results": []}', '{"results": [{"id": "1"}], "paging": {"next": {"after": "7"}}}']
    bad = [None, "", "[]", '{"results": [{"id": "1"}', '{"results": []} x', '{"results": []}, {"results": []}', '{"results": {"id": "1"}}', '{"results": null}', '{"status": "error"}']
    rows = parse_responses(responses(spark, *(("deals", 1, b) for b in good + bad))).orderBy("page_id").collect()
    assert [r.has_results for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r.pos for r in rows] == [None, 0] + [None] * len(bad)
    assert rows[1].next_after == "7"


def test_objects_read_as_sent(spark):
    sent = {
        "id": "007", "updatedAt": "2026-06-01T02:00:00.5Z",
        "properties": {"z": "quote \" and\nline", "a": None, "é": "ü"},
        "associations": {"contacts": {"results": [{"id": "2"}, {"id": "1"}]}, "companies": {"results": []}},
    }
    bodies = [json.dumps({"results": [sent, {"id": None}, {}]}, ensure_ascii=a) for a in (True, False)]
    rows = parse_responses(responses(spark, *(("deals", 1, b) for b in bodies))).orderBy("page_id", "pos").collect()
    assert [tuple(r)[9:] for r in rows[:3]] == [tuple(r)[9:] for r in rows[3:]]
    first = rows[0]
    assert (first.id, [tuple(p) for p in first.properties]) == ("007", list(sent["properties"].items()))
    assert (first.contact_ids, first.company_ids, first.deal_ids) == (["2", "1"], [], None)
    assert first.updated_at is not None
    assert [r.lacks_id for r in rows[:3]] == [False, False, True]


def test_landed_tables_written_as_json_read_back(spark, scratch):
    folder = data_dir("sf0.001")
    lines = read_objects(spark, folder, DEALS).dropDuplicates(["record_id"])

    def kind(column):
        return F.struct(F.transform(column, lambda i: F.struct(i.alias("id"))).alias("results"))

    one = F.struct(
        "id", F.map_from_entries("properties").alias("properties"), F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("updatedAt"),
        F.struct(F.when(F.col("contact_ids").isNotNull(), kind("contact_ids")).alias("contacts"), F.when(F.col("company_ids").isNotNull(), kind("company_ids")).alias("companies")).alias("associations"),
    )
    per_page = lines.select("page_id", "pos", F.to_json(one, {"ignoreNullFields": "false"}).alias("o")).groupBy("page_id").agg(F.sort_array(F.collect_list(F.struct("pos", "o"))).alias("os"))
    bodies = per_page.select("page_id", F.concat(F.lit('{"results":['), F.array_join("os.o", ","), F.lit("]}")).alias("body"))
    raw = read_pages(spark, folder).filter("entity = 'deals'").join(bodies, "page_id", "left").select(RESPONSE_SCHEMA.fieldNames())
    land_responses(spark, raw, f"{scratch}/landed")
    columns = [c for c in object_schema(DEALS).fieldNames() if c not in ("record_id", "pos")]
    back = read_objects(spark, f"{scratch}/landed", DEALS)
    assert back.select("record_id").distinct().count() == back.count() == lines.count()
    assert back.select(columns).exceptAll(lines.select(columns)).isEmpty()


def test_objects_of_pages_with_large_ids_get_a_record_id_of_their_own(spark, scratch):
    body = json.dumps({"results": [{"id": "1"}, {"id": "2"}]})
    sent = responses(spark, *(("deals", 1, body) for _ in range(3)))
    sent = sent.withColumn("page_id", F.lit(2**63 - 1) - F.col("page_id") * 2**61)
    land_responses(spark, sent, f"{scratch}/landed")
    rows = read_objects(spark, f"{scratch}/landed", DEALS).collect()
    assert sorted((r.page_id, r.pos) for r in rows) == [(p, i) for p in (2**62 - 1, 2**63 - 1 - 2**61, 2**63 - 1) for i in (0, 1)]
    assert len({r.record_id for r in rows}) == 6


def test_responses_in_one_file_are_parsed_by_several_tasks(spark, scratch):
    body = json.dumps({"results": [{"id": "1"}]})
    responses(spark, *(("deals", 1, body) for _ in range(64))).coalesce(1).write.parquet(table_path(scratch, RESPONSES_TABLE))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # so little text would else go to one task
    spark.conf.set(setting, "false")
    try:
        stored = land_responses(spark, read_responses(spark, scratch), f"{scratch}/landed")
    finally:
        spark.conf.unset(setting)
    assert stored.count() == 64
    assert len(stored.inputFiles()) > 1


def test_a_missing_or_null_id_is_refused_by_each_job_in_its_way(spark, scratch):
    product = {"name": "pin", "description": None, "price": "1.5"}
    bodies = [
        ("products", 1, json.dumps({"results": [{"id": "1", "properties": product}]})),
        ("products", 2, json.dumps({"results": [{"id": None, "properties": product}]})),
        ("products", 3, json.dumps({"results": [{"properties": product}]})),
    ]
    stored = land_responses(spark, responses(spark, *bodies), f"{scratch}/landed")
    assert [(r.load_no, r.entity) for r in stored.filter("lacks_id").collect()] == [(3, "products")]
    got = {}
    for n, broken in ((1, ()), (2, ()), (3, ("products",))):
        for r in apply_daily_load(spark, f"{scratch}/landed", f"{scratch}/tables", n, snapshot_time(n), broken):
            got[n, r["table_name"]] = (r["outcome"], r["rows_after"], bool(r["reason"]))
    for table in ("dim_products", "dim2_products", "dim3_products"):
        assert got[1, table] == ("applied", 1, False)
        assert got[2, table] == ("failed", 1, True)
    assert got[2, "dim_deals"][0] == "applied" and got[2, "fact_line_items"][0] == "skipped"
    assert {got[3, e.dimension][0] for e in STAR_ENTITIES} == {"skipped"}
    assert got[3, "dim2_products"] == got[3, "dim3_products"] == ("failed", 1, True)


def test_contact_history_follows_the_quarantining_load(spark):
    from snapfold.plans.context import warehouse_root
    from snapfold.specs import CONTACTS

    folder = data_dir("sf0.001")
    star_load_quarantine(spark, folder)
    stored = Warehouse(spark, warehouse_root(spark, folder, JOB), JOB).read("dim_contacts", CONTACTS.table_schema())
    history = contact_history(spark, folder)
    current = history.filter("end_date IS NULL").select(stored.columns)
    assert sorted(map(repr, current.collect())) == sorted(map(repr, stored.collect()))
    versions = {}
    for r in history.orderBy("contact_id", "start_date").collect():
        versions.setdefault(r.contact_id, []).append(r)
    assert any(len(v) > 1 for v in versions.values())
    for own in versions.values():
        for a, b in zip(own, own[1:]):
            assert a.end_date == b.start_date and tuple(a)[1:4] != tuple(b)[1:4]


def test_the_daily_load_takes_pages_with_large_ids(spark, scratch):
    body = json.dumps({"results": [{"id": "1", "properties": {"name": "pin", "description": None, "price": "1.5"}}]})
    sent = responses(spark, ("products", 1, body)).withColumn("page_id", F.lit(2**63 - 1))
    sent.write.parquet(table_path(scratch, RESPONSES_TABLE))
    got = {r.table_name: (r.outcome, r.rows_after) for r in daily_load_from_json(spark, scratch).collect()}
    empty = dict.fromkeys((e.dimension for e in STAR_ENTITIES), ("applied", 0))
    assert got == empty | dict.fromkeys(("dim_products", "dim2_products", "dim3_products"), ("applied", 1))


def test_references_are_checked_without_sending_tables_to_every_executor(spark, scratch, monkeypatch):
    def sent(entity, *objects):
        return (entity, 1, json.dumps({"results": list(objects)}))

    def ids(**kinds):
        return {kind: {"results": [{"id": i}]} for kind, i in kinds.items()}

    person, product = dict.fromkeys(("firstname", "lastname", "email")), {"name": "pin", "description": None, "price": "1"}
    sold = {"quantity": "1", "hs_product_id": "4"}
    bodies = [
        sent("contacts", {"id": "1", "properties": person}), sent("companies", {"id": "2", "properties": {"name": "Ox"}}),
        sent("deals", {"id": "3", "properties": {}, "associations": ids(contacts="01", companies="2")}, {"id": "8", "properties": {}, "associations": ids(contacts="1", companies="9")}),
        sent("products", {"id": "4", "properties": product}),
        sent("line_items", {"id": "5", "properties": sold, "associations": ids(deals="3")}, {"id": "6", "properties": sold, "associations": ids(deals="8")}),
    ]
    land_responses(spark, responses(spark, *bodies), f"{scratch}/landed")
    plans, write = [], Spool.write

    def seen(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df)

    monkeypatch.setattr(Spool, "write", seen)
    apply_quarantine_load(spark, f"{scratch}/landed", f"{scratch}/tables", 1)
    wh = Warehouse(spark, f"{scratch}/tables", JOB)
    assert sorted((r.entity, r.reason) for r in quarantined_lines(wh).collect()) == [("deals", "foreign_key"), ("line_items", "foreign_key")]
    assert [r.line_item_id for r in wh.read("fact_line_items", LINE_ITEMS.table_schema()).collect()] == [5]
    joins = [re.search(r"(\w+) \[(\w+)#", line).groups() for plan in plans for line in plan.splitlines() if "Join [" in line]
    assert {column for kind, column in joins if kind == "SortMergeJoin"} >= {"contact_id", "company_id", "deal_id", "product_id"}
    assert {column for kind, column in joins if kind != "SortMergeJoin"} <= {"page_id"}
