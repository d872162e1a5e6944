"""The load jobs against the row-at-a-time model, on the smallest and the dirtiest data."""

import math

import pytest

import model
from tables import data_dir
from snapfold.plans import product_history, star, star_tables
from snapfold.sources.warehouse import Warehouse

ROOTS = ["sf0.001", "odd"]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def rows_of(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def model_rows(dicts, cols):
    return sorted((tuple(norm(d[c]) for c in cols) for d in dicts), key=repr)


@pytest.fixture(scope="module", params=ROOTS)
def landing(request):
    root = data_dir(request.param)
    return root, model.Landing(root)


def test_star_load_outcomes_and_tables(spark, landing):
    root, land = landing
    expected_outcomes, tables, _ = model.star_fold(land)
    got = rows_of(star_tables.star_load(spark, root), ["load_no", "table_name", "outcome", "rows_after"])
    assert got == model_rows(expected_outcomes, ["load_no", "table_name", "outcome", "rows_after"])
    cols = {
        "contacts": ["contact_id", "firstname", "lastname", "email"],
        "companies": ["company_id", "name"],
        "deals": ["deal_id", "contact_id", "company_id"],
        "products": ["product_id", "name", "description", "price"],
        "line_items": ["line_item_id", "deal_id", "product_id", "quantity"],
    }
    queries = {
        "contacts": star_tables.dim_contacts_final,
        "companies": star_tables.dim_companies_final,
        "deals": star_tables.dim_deals_final,
        "products": star_tables.dim_products_final,
        "line_items": star_tables.fact_line_items_final,
    }
    for entity, query in queries.items():
        assert rows_of(query(spark, root), cols[entity]) == model_rows(tables[entity].values(), cols[entity]), entity


def test_a_backlog_settled_in_pieces_has_the_same_outcomes(spark, landing, scratch, monkeypatch):
    root, land = landing
    expected, tables, _ = model.star_fold(land)
    monkeypatch.setattr(star, "TOGETHER", 3)
    got = star.apply_pending(spark, root, scratch)
    cols = ["load_no", "table_name", "outcome", "rows_after"]
    assert sorted(tuple(r[c] for c in cols) for r in got) == model_rows(expected, cols)
    assert star.apply_pending(spark, root, scratch) == []
    cols = ["line_item_id", "deal_id", "product_id", "quantity"]
    final = star.read_table(Warehouse(spark, scratch, star.JOB), "fact_line_items")
    assert rows_of(final, cols) == model_rows(tables["line_items"].values(), cols)


def test_time_travel_reads_the_published_version(spark, landing):
    root, land = landing
    _, _, snapshots = model.star_fold(land)
    cols = ["product_id", "name", "description", "price"]
    got = rows_of(star_tables.dim_products_after_load(spark, root, 4), cols)
    assert got == model_rows(snapshots[4]["products"].values(), cols)


def test_latest_load_only_skips_the_loads_in_between(spark, landing):
    root, land = landing
    _, tables, _ = model.star_fold(land, loads=[1, 2, land.loads[-1]])
    cols = ["product_id", "name", "description", "price"]
    assert rows_of(star_tables.latest_load_only(spark, root), cols) == model_rows(tables["products"].values(), cols)


HISTORY_COLS = ["surrogate_key", "product_id", "name", "description", "price", "start_date", "end_date"]
PREVIOUS_COLS = ["product_id", "previous_name", "name", "previous_description", "description", "previous_price", "price"]


@pytest.mark.parametrize("standard", [False, True])
def test_scd2_history(spark, landing, standard):
    root, land = landing
    expected, _ = model.scd2_fold(land, standard)
    query = product_history.scd2_standard_history if standard else product_history.scd2_product_history
    assert rows_of(query(spark, root), HISTORY_COLS) == model_rows(expected, HISTORY_COLS)


@pytest.mark.parametrize("standard", [False, True])
def test_scd3_table(spark, landing, standard):
    root, land = landing
    expected = model.scd3_fold(land, standard).values()
    query = product_history.scd3_on_change if standard else product_history.scd3_product_previous
    assert rows_of(query(spark, root), PREVIOUS_COLS) == model_rows(expected, PREVIOUS_COLS)


def test_staging_holds_the_last_accepted_load(spark, landing):
    root, land = landing
    _, (load_no, staged) = model.scd2_fold(land)
    cols = ["load_no", "product_id", "name", "description", "price"]
    expected = [dict(r, load_no=load_no) for r in staged.values()]
    assert rows_of(product_history.staged_products(spark, root), cols) == model_rows(expected, cols)


def test_history_has_no_integrity_violation(spark, landing):
    root, _ = landing
    assert product_history.scd2_integrity_check(spark, root).count() == 0


def test_open_versions_and_closes_agree_with_history(spark, landing):
    root, land = landing
    expected, _ = model.scd2_fold(land)
    open_rows = [h for h in expected if h["end_date"] is None]
    got = rows_of(product_history.scd2_open_versions(spark, root), ["product_id", "surrogate_key"])
    assert got == model_rows(open_rows, ["product_id", "surrogate_key"])
    closes = [(model.snapshot_ts(0), 0)]
    ts_to_load = {model.snapshot_ts(n): n for n in land.loads}
    closes = [{"load_no": ts_to_load[h["end_date"]], "product_id": h["product_id"], "closed_surrogate_key": h["surrogate_key"]} for h in expected if h["end_date"]]
    cols = ["load_no", "product_id", "closed_surrogate_key"]
    assert rows_of(product_history.scd2_versions_to_close(spark, root), cols) == model_rows(closes, cols)
