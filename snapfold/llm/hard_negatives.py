"""Mine hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

An anchor's positives are the closest vectors of its label.  Each positive opens
a window of scores below its own, and the best vectors of other labels in that
window are the hard negatives.  Both are the same search, for the ``k`` highest
scores between two bounds.

The vectors are stored along a Hilbert curve, in blocks of neighbours, each with
the least and greatest value of every dimension (a zone map).  A search starts in
the blocks around the anchor.  What it finds there raises the lower bounds, and
interval arithmetic over the zone maps tells which other blocks can hold a score
between the bounds.  Only those are read, and no neighbour is missed.

Defined results: a vector that is NULL, empty or holds a NULL or a number that
is not finite takes no part, nor does one without a label.  Vectors of other
lengths do not meet.  Ties go to the smaller id.  A row never meets its own id;
apart from that repeated rows count each.  Anchors without positives, and
positives whose window is empty, give no rows.  Components are taken to be below
2^20 in size after scaling.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from snapfold.llm.cover_tree import whole_numbers
from snapfold.sources.spool import Spool

BLOCK_BITS = 12  # a block holds up to 2^12 vectors
PACK_BITS = 3  # anchors of up to 2^3 neighbouring blocks search together
ZONES = 2_048  # zone maps that a task compares at once
CURVE_BITS = 4  # of each dimension
_TOGETHER = 64  # anchors scored at once

_WANTS = "length int, pack long, row long, id long, label long, numbers array<long>, low array<long>, high array<long>"
_FOUND = "row long, window int, id long, score long"


def curve_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve, as rows of bytes, of points with ``bits``-bit whole coordinates.

    From the coarsest level down, each coordinate's bit says how the finer bits
    are turned: the first coordinate's are flipped, or swapped with its own.
    """
    x = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        finer = np.uint32((1 << level) - 1)
        for own in x:
            swap = np.where(own >> level & 1, 0, (x[0] ^ own) & finer).astype(np.uint32)
            flip = np.where(own >> level & 1, finer, 0).astype(np.uint32)
            own ^= swap
            x[0] ^= swap | flip
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, np.uint32((1 << level) - 1), np.uint32(0))
    x ^= turned
    planes = [x >> level & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.array(column.flatten(), float).reshape(rows, -1)


def _along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``key`` of their place on the curve."""
    ends = rows.agg(F.min(F.array_min("numbers")), F.max(F.array_max("numbers"))).first()
    low, span = ends[0] or 0, max(1, (ends[1] or 0) - (ends[0] or 0) + 1)

    def run(batches):
        for batch in batches:
            keys = np.full(batch.num_rows, None, object)
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                own = lengths == length
                cells = (_matrix(batch.column("numbers").filter(pa.array(own)), own.sum()) - low) * (1 << CURVE_BITS) // span
                keys[own] = [k.tobytes() for k in curve_keys(cells, CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "key"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("key", T.BinaryType())]))


def _zone_maps(batches):
    """Least and greatest values of each dimension over the rows that a block has in a batch."""
    for batch in batches:
        lengths, blocks = (batch.column(c).to_numpy() for c in ("length", "block"))
        found = []
        for length, block in np.unique(np.stack([lengths, blocks], 1), axis=0).tolist():
            own = batch.filter(pa.array((lengths == length) & (blocks == block)))
            numbers = _matrix(own.column("numbers"), own.num_rows)
            found.append({"length": length, "block": block, "least": numbers.min(0).astype(int).tolist(), "most": numbers.max(0).astype(int).tolist()})
        values = pa.list_(pa.int64())
        yield pa.RecordBatch.from_pylist(found, pa.schema([("length", pa.int32()), ("block", pa.int64()), ("least", values), ("most", values)]))


def _windows(wants: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors' numbers and bounds; with fewer windows than another anchor, the rest can hold nothing."""
    low, high = (wants.column(c).to_pylist() for c in ("low", "high"))
    most = max(map(len, low))
    pad = lambda bounds, empty: np.array([[*own, *[empty] * (most - len(own))] for own in bounds], float)
    return _matrix(wants.column("numbers"), wants.num_rows), pad(low, np.inf), pad(high, -np.inf)


def best_in_windows(wants: pa.Table, rows: pa.Table, same: bool, k: int) -> tuple[np.ndarray, ...]:
    """Position of the anchor, window, id and score of the ``k`` highest scores in each window, ties to smaller ids."""
    numbers, low, high = _windows(wants)
    candidates, ids, labels = _matrix(rows.column("numbers"), rows.num_rows), rows.column("id").to_numpy(), rows.column("label").to_numpy()
    own_ids, own_labels = wants.column("id").to_numpy(), wants.column("label").to_numpy()
    out = []
    for start in range(0, len(numbers), _TOGETHER):
        part = slice(start, start + _TOGETHER)
        scores = numbers[part] @ candidates.T
        allowed = ((own_labels[part, None] == labels) == same) & (own_ids[part, None] != ids)
        for window in range(low.shape[1]):
            fits = allowed & (scores >= low[part, window, None]) & (scores <= high[part, window, None])
            held = np.where(fits, scores, -np.inf)
            if held.shape[1] > k:
                fits &= held >= np.partition(held, -k, 1)[:, -k, None]
            anchor, at = np.nonzero(fits)
            order = np.lexsort([ids[at], -held[anchor, at], anchor])
            anchor, at = anchor[order], at[order]
            first = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < k
            anchor, at = anchor[first], at[first]
            out.append((anchor + start, np.full(len(at), window), ids[at], held[anchor, at].astype(np.int64)))
    return tuple(map(np.concatenate, zip(*out)))


def _search(wants: DataFrame, stored: DataFrame, zones: DataFrame, same: bool, k: int, spool: Spool) -> DataFrame:
    """``row``, ``window``, ``rank``, ``id`` and ``score``: the ``k`` highest scores in each window of each anchor."""

    def around(own: pa.Table, rows: pa.Table) -> pa.Table:
        """The anchors with what their own blocks hold, and lower bounds raised to the worst of ``k`` found."""
        names = [*own.column_names, "found"]
        kind = pa.list_(pa.struct([("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))
        if not own.num_rows:
            return own.append_column("found", pa.array([], kind))
        low, found = own.column("low").to_pylist(), [[] for _ in range(own.num_rows)]
        held: dict = {}
        for anchor, window, i, score in zip(*(x.tolist() for x in best_in_windows(own, rows, same, k))):
            found[anchor].append({"window": window, "id": i, "score": score})
            held.setdefault((anchor, window), []).append(score)
        for (anchor, window), scores in held.items():
            if len(scores) == k:
                low[anchor][window] = scores[-1]
        columns = dict(zip(own.column_names, own.columns)) | {"low": pa.array(low, pa.list_(pa.int64())), "found": pa.array(found, kind)}
        return pa.table([columns[c] for c in names], names)

    def choose(own: pa.Table, maps: pa.Table) -> pa.Table:
        """Blocks that may hold a score between the bounds of one of the anchors."""
        if not own.num_rows or not maps.num_rows:
            return pa.table({"length": pa.array([], pa.int32()), "pack": pa.array([], pa.int64()), "block": pa.array([], pa.int64())})
        numbers, low, high = _windows(own)
        least, most = (_matrix(maps.column(c), maps.num_rows).T for c in ("least", "most"))
        up, down, hit = np.maximum(numbers, 0), np.minimum(numbers, 0), np.zeros(maps.num_rows, bool)
        for start in range(0, len(numbers), _TOGETHER):
            part = slice(start, start + _TOGETHER)
            highest, lowest = up[part] @ most + down[part] @ least, up[part] @ least + down[part] @ most
            for window in range(low.shape[1]):
                hit |= ((highest >= low[part, window, None]) & (lowest <= high[part, window, None])).any(0)
        blocks = np.unique(maps.column("block").to_numpy()[hit])
        pack = own.column("pack")[0].as_py()
        blocks = blocks[blocks >> PACK_BITS != pack]
        return pa.table({"length": pa.array([numbers.shape[1]] * len(blocks), pa.int32()), "pack": pa.array([pack] * len(blocks), pa.int64()), "block": blocks})

    def read(own: pa.Table, rows: pa.Table) -> pa.Table:
        found = best_in_windows(own, rows, same, k) if own.num_rows and rows.num_rows else [np.zeros(0, int)] * 4
        row = own.column("row").to_numpy()[found[0]]
        return pa.table({"row": pa.array(row, pa.int64()), "window": pa.array(found[1], pa.int32()), "id": pa.array(found[2], pa.int64()), "score": pa.array(found[3], pa.int64())})

    rows = stored.select("length", F.shiftright("block", PACK_BITS).alias("pack"), "id", "label", "numbers")
    kind = "array<struct<window: int, id: long, score: long>>"
    begun = wants.groupBy("length", "pack").cogroup(rows.groupBy("length", "pack")).applyInArrow(around, f"{_WANTS}, found {kind}")
    begun = spool.write(begun)

    parts = -(-zones.count() // ZONES) or 1
    own = begun.drop("found").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    packs = begun.select("length", F.col("pack").alias("pack")).distinct()  # a column of its own for the two sides to differ
    maps = zones.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")).join(packs, "length")
    by = ["length", "pack", "part"]
    chosen = own.groupBy(*by).cogroup(maps.groupBy(*by)).applyInArrow(choose, "length int, pack long, block long")
    chosen = spool.write(chosen.distinct())

    by = ["length", "pack", "block"]
    asking = begun.drop("found").join(chosen, ["length", "pack"]).groupBy(*by)
    asked = stored.select("length", "block", "id", "label", "numbers").join(chosen, ["length", "block"]).groupBy(*by)
    found = asking.cogroup(asked).applyInArrow(read, _FOUND).unionByName(begun.select("row", F.inline("found")))
    order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _floor_share(score: Column, percent: int) -> Column:
    """Greatest whole number that is at most ``percent`` hundredths of a score."""
    return ((score * percent - F.pmod(score * percent, F.lit(100))) / 100).cast("long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores, which are inner products.

    A negative scores from ``low`` to ``high`` percent of what the positive does.
    """
    spool = Spool(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(finite & (F.size(vector) > 0) & F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.size(vector).alias("length"), F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        whole_numbers(F.col(vector)).alias("numbers"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    order = ["length", "key", "id"]
    sorted_rows = _along_curve(rows).repartitionByRange(*order).sortWithinPartitions(*order).drop("key")
    stored = sorted_rows.withColumn("row", F.monotonically_increasing_id()).withColumn("block", F.shiftright("row", BLOCK_BITS))
    stored = spool.write(stored)
    zones = spool.write(stored.select("length", "block", "numbers").mapInArrow(_zone_maps, "length int, block long, least array<long>, most array<long>"))

    anchors = stored.filter("asks").select("length", F.shiftright("block", PACK_BITS).alias("pack"), "row", "id", "label", "numbers")
    any_score = [F.array(F.lit(bound)).cast("array<long>").alias(name) for name, bound in (("low", -(1 << 62)), ("high", 1 << 62))]
    alike = spool.write(_search(anchors.select("*", *any_score), stored, zones, True, positives, spool))

    each = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    alike = alike.groupBy("row").agg(each.alias("positives"))
    wants = spool.write(anchors.join(alike, "row"))
    bounds = [
        F.transform("positives", lambda p: -_floor_share(-p["score"], low)).alias("low"),
        F.transform("positives", lambda p: _floor_share(p["score"], high)).alias("high"),
    ]
    unlike = _search(wants.select(*anchors.columns, *bounds), stored, zones, False, negatives, spool)
    positive = F.get("positives", F.col("window"))
    return unlike.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(wants.select("row", "id", "positives"), "row").select(
        F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", "negative_id", positive["score"].alias("positive_score"), "negative_score"
    )
