"""Find links among rows that meet under a key, without listing all pairs of a group.

Links are found by widening circles: whatever is near an already reached row
leaves the group at once, so many rows close to each other cost one link each,
and what is connected stays connected.  Groups beyond a bound are compared in
blocks, each pair of blocks a group of its own, so no task holds more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from snapfold.sources.spool import Spool

SMALL = 1_000  # rows of a group that is compared together with others

#: From the positions of rows, and of as many others, which of them are near.
Near = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Gets the values of rows ready and returns what compares them.
Comparer = Callable[[np.ndarray], Near]


def links_within(rows: np.ndarray, near: Near) -> list[tuple[int, int]]:
    """Pairs of near rows: enough links to connect whatever is connected."""
    left, out = rows, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = near(left, np.full(len(left), at))
            if close.any():
                out.extend((at, other) for other in left[close].tolist())
                reached.extend(left[close].tolist())
                left = left[~close]
    return out


def links_in_groups(groups: np.ndarray, rows: np.ndarray, near: Near) -> tuple[np.ndarray, np.ndarray]:
    """The same for many small groups (equal neighbours in ``groups``), one circle of each at a time."""
    reached, links = np.zeros(len(rows), bool), []
    while len(rows):
        # A group goes on from a row that is reached, or else from its first.
        order = np.lexsort([~reached, groups])
        groups, rows, reached = groups[order], rows[order], reached[order]
        start = np.append(True, groups[1:] != groups[:-1])
        others = np.flatnonzero(~start & ~reached)
        a, b = rows[start][np.cumsum(start) - 1][others], rows[others]
        close = near(b, a)
        links.append((a[close], b[close]))
        reached[others[close]] = True
        unreached = np.zeros(int(groups[-1]) + 1, bool)
        unreached[groups[others[~close]]] = True
        stay = ~start & unreached[groups]
        groups, rows, reached = groups[stay], rows[stay], reached[stay]
    return tuple(np.concatenate(x).astype(int) for x in zip(*links)) if links else (np.zeros(0, int),) * 2


def _link(keys: np.ndarray, nodes: np.ndarray, values: np.ndarray, comparer: Comparer) -> tuple[np.ndarray, np.ndarray]:
    near = comparer(values)
    start = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    start = np.concatenate([[0], start]) if len(keys) else start
    size = np.diff(start, append=len(keys))
    two = start[size == 2]
    two = two[near(two, two + 1)]
    small = (size > 2) & (size <= SMALL)
    own = np.flatnonzero(np.repeat(small, size))
    a, b = (x.tolist() for x in links_in_groups(np.repeat(np.arange(len(size)), size)[own], own, near))
    for i, n in zip(start[size > SMALL].tolist(), size[size > SMALL].tolist()):
        for x, y in links_within(np.arange(i, i + n), near):
            a.append(x)
            b.append(y)
    return nodes[np.append(two, a).astype(int)], nodes[np.append(two + 1, b).astype(int)]


def _groups(batches: Iterator[pa.RecordBatch], comparer: Comparer, most: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) among rows in order of their keys; rows of groups beyond ``most`` come back with their key and value."""
    held: list[np.ndarray] | None = None
    passing = None

    def out(kind: pa.DataType, a, b, keys=None, values=None):
        n = len(a)
        keys = pa.nulls(n, pa.int64()) if keys is None else pa.array(keys)
        values = pa.nulls(n, kind) if values is None else pa.array(values, kind)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), keys, values], ["a", "b", "key", "value"])

    for batch in batches:
        kind = batch.schema.field("value").type
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if passing is not None:
            n = np.searchsorted(rows[0], passing, "right")
            yield out(kind, rows[1][:n], rows[1][:n], rows[0][:n], rows[2][:n])
            rows = [r[n:] for r in rows]
        if not len(rows[0]):
            continue
        passing = None
        held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        whole = np.searchsorted(held[0], held[0][-1])
        yield out(kind, *_link(*(h[:whole] for h in held), comparer))
        held = [h[whole:] for h in held]
        if len(held[0]) > most:
            passing = held[0][0]
            yield out(kind, held[1], held[1], held[0], held[2])
            held = None
    if held is not None:
        yield out(kind, *_link(*held, comparer))


def find_links(rows: DataFrame, comparer: Comparer, most: int, spool: Spool) -> DataFrame:
    """``rows`` has columns key, node (both long) and value.  Returns links ``a``, ``b`` between nodes.

    Two rows of equal key whose values are near are linked, directly or through others.
    """
    kind, links = rows.schema["value"].dataType.simpleString(), None
    while True:
        met = rows.select("key", "node", "value").repartition("key").sortWithinPartitions("key")
        found = spool.write(met.mapInArrow(lambda b: _groups(b, comparer, most), f"a long, b long, key long, value {kind}"))
        own = found.filter("key IS NULL").select("a", "b")
        links = own if links is None else links.unionByName(own)
        late = found.filter("key IS NOT NULL").select("key", F.col("a").alias("node"), "value")
        if late.isEmpty():
            return links
        crowd = late.groupBy("key").agg(F.ceil(F.count("*") * 4 / most).alias("blocks"))
        late = late.join(crowd, "key").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        late = late.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
        rows = late.select(pair.alias("key"), "node", "value")
