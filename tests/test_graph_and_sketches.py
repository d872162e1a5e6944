"""Account components against union-find; sketches against exact counts."""

import math
from collections import defaultdict

import pyarrow.parquet as pq

import model
from tables import data_dir
from snapfold.operators.components import connected_components
from snapfold.plans import accounts, sketches


def union_find_components(root):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in pq.read_table(f"{root}/deal_objects.parquet").to_pylist():
        nodes = [(1, model.key(c)) for c in row["contact_ids"] or [] if model.key(c) is not None]
        nodes += [(0, model.key(c)) for c in row["company_ids"] or [] if model.key(c) is not None]
        for n in nodes:
            find(n)
        for a, b in zip(nodes, nodes[1:]):
            parent[find(a)] = find(b)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for n in members:
            out[n] = smallest
    return out


def test_components_match_union_find(spark):
    root = data_dir("odd")
    expected = union_find_components(root)
    got = {}
    for r in accounts.contact_company_components(spark, root).collect():
        node = (0 if r["node_type"] == "company" else 1, r["node_key"])
        got[node] = (0 if r["component_type"] == "company" else 1, r["component_key"])
    assert got == expected


def test_approximate_distinct_emails_within_two_percent(spark):
    root = data_dir("sf0.01")
    exact = defaultdict(set)
    for row in pq.read_table(f"{root}/contact_objects.parquet").to_pylist():
        email = model.prop(row, "email")[1]
        if email is not None and email.strip().lower():
            exact[row["load_no"]].add(email.strip().lower())
    for r in sketches.approx_distinct_emails_per_load(spark, root).collect():
        n = len(exact[r["load_no"]])
        assert abs(r["approx_emails"] - n) <= 0.02 * n


def test_hot_products_are_the_exact_heavy_hitters(spark):
    root = data_dir("sf0.01")
    counts, total = defaultdict(int), 0
    for row in model.distinct(pq.read_table(f"{root}/line_item_objects.parquet").to_pylist()):
        k = model.key(model.prop(row, "hs_product_id")[1])
        if k is not None:
            counts[k] += 1
            total += 1
    expected = {k for k, n in counts.items() if n / total >= 0.01}
    got = {r["product_id"]: r["share"] for r in sketches.approx_hot_products(spark, root).collect()}
    assert set(got) == expected
    assert all(math.isclose(got[k], counts[k] / total, abs_tol=1e-3) for k in got)


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1000), (None, 5), (2001, 2000)]
    labels = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert labels == {**{i: 0 for i in range(301)}, 1000: 1000, 2000: 2000, 2001: 2000}
