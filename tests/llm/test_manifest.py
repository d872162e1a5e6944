"""The dataset manifest against a plain version that builds the tree in lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from snapfold.llm.manifest import FAN, fold, manifest, path_hash, record_hash


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(hashes):
    """Root, and for each leaf its neighbours on every level as (before, after)."""
    paths, under = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + FAN, len(hashes))) for i in range(0, len(hashes), FAN)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf].append(("".join(hashes[run[0] : k]), "".join(hashes[k + 1 : run[-1] + 1])))
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        hashes = [digest(*(hashes[k] for k in run)) for run in runs]
    return hashes[0], paths


def plain_manifest(rows):
    """(id, group, leaf, subroot, root, path) of each row."""
    marked = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, group, text in rows:
        groups.setdefault(group, []).append((i, digest(marked(i), marked(group), marked(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))) for g in order}
    built = {g: plain_tree([leaf for _, leaf in trees[g]]) for g in order}
    root, over = plain_tree([built[g][0] for g in order])
    return [
        (i, g, leaf, built[g][0], root, tuple(path + over[k])) for k, g in enumerate(order) for (i, leaf), path in zip(trees[g], built[g][1])
    ]


def rows_of(sizes):
    return [(i, group, None if i % 7 == 3 else "Text é " * (i % 3) + str(i % 11)) for group, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize(
    "rows",
    [
        rows_of({"a": 1}),
        [*rows_of({None: 3, "": 1, "b": 300, "é": 16, "Z": 257} | {f"g{k}": 1 + k % 3 for k in range(40)}), (None, "g1", "x"), (1, "g1", "again"), (1, "g1", "again"), (5, None, "long " * 50_000)],
    ],
)
def test_same_tree_as_in_lists(spark, rows):
    docs = spark.createDataFrame(rows, "id long, source string, text string").repartition(5)
    found = manifest(docs, ["id", "source", "text"], "source", "id").withColumns({"folded": fold("leaf", "path"), "digest": path_hash("path")}).collect()
    got = sorted((r.id or -1, str(r.source), r.leaf, r.subroot, r.root, tuple(tuple(s) for s in r.path)) for r in found)
    want = plain_manifest(rows)
    assert got == sorted((i or -1, str(g), *rest) for i, g, *rest in want)
    assert all(r.folded == r.root for r in found)
    digests = {(r.leaf, r.digest) for r in found}
    assert digests == {(leaf, digest(*(b + a for b, a in path))) for _, _, leaf, _, _, path in want}


def test_changed_rows_lead_elsewhere(spark):
    rows = rows_of({"a": 40, "b": 3})
    proved = manifest(spark.createDataFrame(rows, "id long, source string, text string"), ["id", "source", "text"], "source", "id")
    changed = proved.withColumn("claimed", F.when(F.col("id") == 2, record_hash("id", "source", F.lit("other"))).otherwise(F.col("leaf")))
    wrong = changed.filter(fold("claimed", "path") != F.col("root")).select("id", "source").collect()
    assert sorted(map(tuple, wrong)) == [(2, "a"), (2, "b")]


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "hash long, row string, tree string")
    assert manifest(docs, ["hash", "row"], "row", "hash").count() == 0
    docs = spark.createDataFrame([(1, "s", "t"), (2, "s", "u")], "number long, place string, path string")
    assert manifest(docs, ["number", "path"], "place", "number").count() == 2
