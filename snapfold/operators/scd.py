"""Slowly-changing-dimension merges as set-based DataFrame operations.

Type 1 overwrites by key, type 2 keeps a version history with validity
intervals and surrogate keys, type 3 keeps the current and the previous value.
The type-2 and type-3 rules come in two flavours: ``reference`` reproduces
the daily loads' original SQL exactly (a change to or from NULL is ignored, a
value seen before is never reopened, type 3 shifts on every load) and
``standard`` is the textbook rule (null-safe comparison with the open version,
type 3 shifts only on change).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from snapfold.functions.compare import differs, differs_null_safe
from snapfold.functions.time import ntz
from snapfold.operators.sequence import number_rows
from snapfold.sources.spool import Spool

REFERENCE = "reference"
STANDARD = "standard"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row that comes last in ``order``, taken whole (NULLs included).

    An aggregation rather than a window: each task pre-aggregates its rows, so
    a key repeated many times does not move all its rows through one shuffle.
    """
    value = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.max_by(value, rank).alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns])


def scd1_merge(current: DataFrame, updates: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Type 1: insert new keys, overwrite every column of sent keys, keep the rest.

    ``updates`` may hold several rows per key; the last one in ``order`` wins
    whole.  Stored rows rank below every update.
    """
    cols = current.columns
    attrs = [c for c in cols if c != key]
    zero = [F.lit(0).alias(f"_o{i}") for i in range(len(order))]
    stored = current.select(*cols, F.lit(0).alias("_src"), *zero)
    sent = updates.select(*cols, F.lit(1).alias("_src"), *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)])
    merged = latest_per_key(stored.unionByName(sent), [key], ["_src"] + [f"_o{i}" for i in range(len(order))], attrs)
    return merged.select(*cols)


def rows_as_of(keyed: DataFrame, states: str, loads: Sequence[int]) -> DataFrame:
    """Per load, the state each key is in: its last one at or before that load.

    ``states`` is a column of (``load_no``, ``row``) structs in load order; keys
    without a state yet are left out.  Returns the other columns of ``keyed``,
    ``load_no`` and the fields of ``row``.
    """
    others = [c for c in keyed.columns if c != states]
    each = keyed.select(*others, states, F.explode(F.array(*map(F.lit, loads))).alias("load_no"))
    past = F.filter(states, lambda state: state["load_no"] <= F.col("load_no"))
    return each.select(*others, "load_no", F.get(past, F.size(past) - 1).alias("_last")).filter("_last IS NOT NULL").select(*others, "load_no", "_last.row.*")


def sent_in_order(stored: DataFrame, updates: DataFrame, key: str, order: Sequence[str], attrs: Sequence[str], before: int) -> DataFrame:
    """``key`` and ``states``: its stored row, as of load ``before``, and the last row that each load sent."""
    sent = latest_per_key(updates, [key, "load_no"], order, attrs)
    every = stored.select(key, F.lit(before).alias("load_no"), *attrs).unionByName(sent.select(key, "load_no", *attrs))
    state = F.struct("load_no", F.struct(*attrs).alias("row"))
    return every.groupBy(key).agg(F.array_sort(F.collect_list(state), lambda a, b: a["load_no"] - b["load_no"]).alias("states"))


def scd1_versions(current: DataFrame, updates: DataFrame, key: str, order: Sequence[str], loads: Sequence[int]) -> DataFrame:
    """Type 1, for several loads at once: the table as each of ``loads`` leaves it, with ``load_no``.

    ``updates`` has the rows of all these loads.  The same as merging one load
    after the other, in one aggregation: a key is held once for each load that sent it.
    """
    attrs = [c for c in current.columns if c != key]
    return rows_as_of(sent_in_order(current, updates, key, order, attrs, min(loads) - 1), "states", loads).select(*current.columns, "load_no")


def _side(df: DataFrame, prefix: str, cols: Sequence[str]):
    return df.select(*[F.col(c).alias(prefix + c) for c in cols]), (lambda c: F.col(prefix + c))


def scd2_merge(
    history: DataFrame,
    staged: DataFrame,
    key: str,
    tracked: Sequence[str],
    load_ts: Column,
    next_surrogate: int | None,
    mode: str = REFERENCE,
) -> tuple[DataFrame, DataFrame]:
    """Type 2: close changed open versions and append new versions.

    ``staged`` holds one row per key.  Returns the new history and the
    appended rows.  In ``reference`` mode an open version closes when it
    ``differs`` from the staged row, and a staged row is appended only when it
    ``differs`` from every earlier version of its key, closed ones included (a
    keyed anti join whose residual is the negated comparison: the exact
    meaning of the original row-wise NOT IN).  In ``standard`` mode the open
    version is compared null-safely and replaced whenever it differs.  With
    ``next_surrogate`` None the history has no surrogate keys.
    """
    hcols = history.columns
    scols = [key, *tracked]
    s, s_col = _side(staged, "_s_", scols)
    h_col = F.col
    is_open = F.col("end_date").isNull()
    sent = s_col(key).isNotNull()

    if mode == REFERENCE:
        change = differs(h_col, s_col, tracked)
    elif mode == STANDARD:
        change = differs_null_safe(h_col, s_col, tracked)
    else:
        raise ValueError(mode)

    joined = history.join(s, history[key] == s[f"_s_{key}"], "left")
    closes = is_open & sent & change
    new_history = joined.select(
        *[F.when(closes, load_ts.cast(T.TimestampNTZType())).otherwise(F.col("end_date")).alias(c) if c == "end_date" else F.col(c) for c in hcols]
    )

    if mode == REFERENCE:
        # Unlike every version of the key, closed ones included.
        alike = (s[f"_s_{key}"] == history[key]) & ~differs(s_col, h_col, tracked)
        opened = s.join(history, alike, "left_anti")
    else:
        # No open version, or the open version differs null-safely.
        open_h = history.filter(is_open)
        alike = (s[f"_s_{key}"] == open_h[key]) & ~differs_null_safe(s_col, h_col, tracked)
        opened = s.join(open_h, alike, "left_anti")

    opened = opened.select(*[s_col(c).alias(c) for c in scols])
    numbered = opened if next_surrogate is None else number_rows(opened, [key], next_surrogate, "surrogate_key")
    appended = numbered.select(
        "*",
        load_ts.cast(T.TimestampNTZType()).alias("start_date"),
        F.lit(None).cast(T.TimestampNTZType()).alias("end_date"),
    ).select(*hcols)
    return new_history.unionByName(appended), appended


def _history_by_key(stored: DataFrame, staged: DataFrame, key: str, stored_columns: Sequence[str], sent_columns: Sequence[str]) -> DataFrame:
    """``key``, its stored rows (``stored``) and its staged rows in load order (``sent``), in one shuffle for both."""
    held = stored.select(key, F.struct(*stored_columns).alias("stored"))
    sent = staged.select(key, F.struct("load_no", *sent_columns).alias("sent"))
    both = held.unionByName(sent, allowMissingColumns=True).groupBy(key)
    return both.agg(F.collect_list("stored").alias("stored"), F.array_sort(F.collect_list("sent")).alias("sent"))


def _fields(row: Column):
    return lambda name: row[name]


def scd2_versions(
    history: DataFrame, staged: DataFrame, key: str, tracked: Sequence[str], load_ts: Mapping[int, dt.datetime], next_surrogate: int, mode: str = REFERENCE
) -> DataFrame:
    """Type 2, for several loads at once: the history as each load of ``load_ts`` leaves it, with ``load_no``.

    ``staged`` holds one row per key and load.  Each key's staged rows are folded
    into its versions in load order, by the rules of ``scd2_merge``.
    """
    if mode not in (REFERENCE, STANDARD):
        raise ValueError(mode)
    changed = differs if mode == REFERENCE else differs_null_safe
    loads, before = sorted(load_ts), min(load_ts) - 1
    stamp = F.create_map(*[x for n in loads for x in (F.lit(n), ntz(load_ts[n]))])
    types = {f.name: f.dataType.simpleString() for f in history.schema.fields}
    columns = ["surrogate_key", *tracked, "start_date", "end_date"]
    kind = f"array<struct<{', '.join(f'{c}: {types[c]}' for c in columns)}, opened: int, closed: int>>"

    def merge(versions: Column, sent: Column) -> Column:
        def close(version: Column) -> Column:
            hit = version["end_date"].isNull() & changed(_fields(version), _fields(sent), tracked)
            kept = [version[c].alias(c) for c in ("surrogate_key", *tracked, "start_date")]
            return F.struct(*kept, F.when(hit, sent["ts"]).otherwise(version["end_date"]), version["opened"], F.when(hit, sent["load_no"]).otherwise(version["closed"]))

        def alike(version: Column) -> Column:
            same = ~changed(_fields(sent), _fields(version), tracked)
            return same if mode == REFERENCE else same & version["end_date"].isNull()

        new = F.struct(F.lit(None), *[sent[c] for c in tracked], sent["ts"], F.lit(None), sent["load_no"], F.lit(None))
        opened = F.when(F.exists(versions, alike), F.array().cast(kind)).otherwise(F.array(new).cast(kind))
        return F.concat(F.transform(versions, close).cast(kind), opened)

    stored = history.withColumns({"opened": F.lit(before), "closed": F.when(F.col("end_date").isNotNull(), before)})
    keyed = _history_by_key(stored, staged.withColumn("ts", stamp[F.col("load_no")]), key, [*columns, "opened", "closed"], ["ts", *tracked])
    folded = Spool(history.sparkSession).write(keyed.select(key, F.inline(F.aggregate("sent", F.col("stored").cast(kind), merge))))
    new = number_rows(folded.filter("surrogate_key IS NULL").drop("surrogate_key"), ["opened", key], next_surrogate, "surrogate_key")
    every = folded.filter("surrogate_key IS NOT NULL").unionByName(new).withColumn("load_no", F.explode(F.array(*map(F.lit, loads))))
    end = F.when(F.col("closed") <= F.col("load_no"), F.col("end_date"))
    return every.filter("opened <= load_no").withColumn("end_date", end).select(*history.columns, "load_no")


def scd3_versions(current: DataFrame, staged: DataFrame, key: str, tracked: Sequence[str], loads: Sequence[int], mode: str = REFERENCE) -> DataFrame:
    """Type 3, for several loads at once: the table as each of ``loads`` leaves it, with ``load_no``.

    Current values move into ``previous_*`` for every sent key; new keys start
    with NULL there, and keys not sent stay as they are.  In ``reference`` mode
    every sent key shifts, changed or not, and a sent NULL replaces a stored
    value.  In ``standard`` mode a key shifts only when some tracked value
    differs null-safely.  ``staged`` holds one row per key and load.
    """
    if mode not in (REFERENCE, STANDARD):
        raise ValueError(mode)
    attrs = [f for f in current.schema.fields if f.name != key]
    kind = f"array<struct<load_no: int, row: struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in attrs)}>>>"

    def merge(states: Column, sent: Column) -> Column:
        last = F.get(states, F.size(states) - 1)["row"]
        moved = F.struct(*[(last[f.name.removeprefix("previous_")] if f.name.startswith("previous_") else sent[f.name]).alias(f.name) for f in attrs])
        if mode == STANDARD:
            moved = F.when(last.isNull() | differs_null_safe(_fields(last), _fields(sent), tracked), moved).otherwise(last)
        return F.concat(states, F.array(F.struct(sent["load_no"], moved)).cast(kind))

    keyed = _history_by_key(current, staged, key, [f.name for f in attrs], tracked)
    start = F.transform("stored", lambda row: F.struct(F.lit(min(loads) - 1), row)).cast(kind)
    states = keyed.select(key, F.aggregate("sent", start, merge).alias("states"))
    return rows_as_of(states, "states", loads).select(*current.columns, "load_no")
