"""A small row-at-a-time model of the load rules, used as the expected result.

It reads the landed tables with pyarrow and replays the loads with plain
Python dictionaries and loops, written independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

ENTITY_TABLES = {
    "contacts": "contact_objects",
    "companies": "company_objects",
    "deals": "deal_objects",
    "products": "product_objects",
    "line_items": "line_item_objects",
}
ORDER = ["contacts", "companies", "deals", "products", "line_items"]
DIM = {
    "contacts": "dim_contacts",
    "companies": "dim_companies",
    "deals": "dim_deals",
    "products": "dim_products",
    "line_items": "fact_line_items",
}
REQUIRED_PROPS = {
    "contacts": ["firstname", "lastname", "email"],
    "companies": ["name"],
    "deals": [],
    "products": ["name", "description", "price"],
    "line_items": ["hs_product_id", "quantity"],
}
REQUIRED_LISTS = {"deals": ["contact_ids", "company_ids"], "line_items": ["deal_ids"]}

KEY_RE = re.compile(r"[0-9]{1,38}")
REAL_RE = re.compile(r"\s*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*", re.ASCII)
SPECIAL_RE = re.compile(r"\s*[+-]?(?i:nan|inf|infinity)\s*", re.ASCII)
INT_RE = re.compile(r"\s*[+-]?[0-9]+\s*", re.ASCII)


def read_table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        if r["record_id"] not in seen:
            seen.add(r["record_id"])
            out.append(r)
    return out


def prop(row, name):
    """(present, value) of the last element named ``name``."""
    present, value = False, None
    for p in row["properties"] or []:
        if p["name"] == name:
            present, value = True, p["value"]
    return present, value


def key(text):
    if text is not None and KEY_RE.fullmatch(text):
        return Decimal(int(text))
    return None


def first(values):
    return values[0] if values else None


def text_ok(v):
    return v is None or len(v.rstrip(" ")) <= 255


def text_store(v):
    return v if v is None or len(v) <= 255 else v[:255]


def real_value(v):
    s = v.strip(" \t\n\r\f\v")
    return np.float32(float(s))


def real_ok(v):
    if v is None:
        return True
    if not REAL_RE.fullmatch(v):
        return False
    if SPECIAL_RE.fullmatch(v):
        return True
    with np.errstate(over="ignore"):
        f = real_value(v)
    if math.isinf(f):
        return False
    mantissa = re.split(r"[eE]", v.strip())[0]
    return f != 0 or not re.search(r"[1-9]", mantissa)


def real_store(v):
    if v is None:
        return None
    with np.errstate(over="ignore"):
        return float(real_value(v))


def int_ok(v):
    if v is None:
        return True
    return bool(INT_RE.fullmatch(v)) and -(2**31) <= int(v.strip()) <= 2**31 - 1


def int_store(v):
    return None if v is None else int(v.strip())


def raw_columns(entity, row):
    """(column, kind, raw text) of the stored columns of one line."""
    if entity == "contacts":
        return [("contact_id", "key", row["id"])] + [(p, "text", prop(row, p)[1]) for p in ("firstname", "lastname", "email")]
    if entity == "companies":
        return [("company_id", "key", row["id"]), ("name", "text", prop(row, "name")[1])]
    if entity == "deals":
        return [
            ("deal_id", "key", row["id"]),
            ("contact_id", "key", first(row["contact_ids"])),
            ("company_id", "key", first(row["company_ids"])),
        ]
    if entity == "products":
        return [("product_id", "key", row["id"])] + [
            ("name", "text", prop(row, "name")[1]),
            ("description", "text", prop(row, "description")[1]),
            ("price", "real", prop(row, "price")[1]),
        ]
    return [
        ("line_item_id", "key", row["id"]),
        ("deal_id", "key", first(row["deal_ids"])),
        ("product_id", "key", prop(row, "hs_product_id")[1]),
        ("quantity", "int", prop(row, "quantity")[1]),
    ]


OK = {"key": lambda v: v is None or bool(KEY_RE.fullmatch(v)), "text": text_ok, "real": real_ok, "int": int_ok}
STORE = {"key": key, "text": text_store, "real": real_store, "int": int_store}


def line_ok(entity, row):
    return all(OK[kind](v) for _, kind, v in raw_columns(entity, row))


def stored(entity, row):
    return {c: STORE[kind](v) for c, kind, v in raw_columns(entity, row)}


def missing_path(entity, row):
    if any(not prop(row, p)[0] for p in REQUIRED_PROPS[entity]):
        return True
    return any(not row[c] for c in REQUIRED_LISTS.get(entity, []))


class Landing:
    def __init__(self, root):
        self.pages = read_table(root, "crm_pages")
        self.lines = {e: distinct(read_table(root, t)) for e, t in ENTITY_TABLES.items()}
        self.loads = sorted({p["load_no"] for p in self.pages})

    def of(self, entity, load_no):
        return [r for r in self.lines[entity] if r["load_no"] == load_no]

    def pages_of(self, load_no, entity=None):
        return [p for p in self.pages if p["load_no"] == load_no and (entity is None or p["entity"] == entity)]


def page_problem(pages):
    return any(p["status_code"] != 200 for p in pages) or any(p["status_code"] == 200 and not p["has_results"] for p in pages)


def star_fold(landing, loads=None):
    """Returns (outcome rows, tables after each load)."""
    tables = {e: {} for e in ORDER}
    keys = {"contacts": "contact_id", "companies": "company_id", "deals": "deal_id", "products": "product_id", "line_items": "line_item_id"}
    fks = {"deals": [("contact_id", "contacts"), ("company_id", "companies")], "line_items": [("deal_id", "deals"), ("product_id", "products")]}
    outcomes, snapshots = [], {}
    for n in loads or landing.loads:
        lines = {e: landing.of(e, n) for e in ORDER}
        rejected = page_problem(landing.pages_of(n)) or any(missing_path(e, r) for e in ORDER for r in lines[e])
        stopped = rejected
        for e in ORDER:
            if stopped:
                outcome = "skipped"
            else:
                ok = all(line_ok(e, r) for r in lines[e])
                rows = [stored(e, r) for r in lines[e]] if ok else []
                for col, parent in fks.get(e, []):
                    if any(r[col] is not None and r[col] not in tables[parent] for r in rows):
                        ok = False
                if ok:
                    for r, raw in sorted(zip(rows, lines[e]), key=lambda x: (x[1]["page_no"], x[1]["pos"])):
                        tables[e][r[keys[e]]] = r
                    outcome = "applied"
                else:
                    outcome, stopped = "failed", True
            outcomes.append({"load_no": n, "table_name": DIM[e], "outcome": outcome, "rows_after": len(tables[e])})
        snapshots[n] = {e: dict(t) for e, t in tables.items()}
    return outcomes, tables, snapshots


def product_load(landing, n):
    """Staged products of load n, or None when the load is rejected."""
    lines = landing.of("products", n)
    if page_problem(landing.pages_of(n, "products")):
        return None
    if any(missing_path("products", r) or not line_ok("products", r) for r in lines):
        return None
    staged = {}
    for r in lines:
        row = stored("products", r)
        if row["product_id"] in staged:
            return None
        staged[row["product_id"]] = row
    return staged


def snapshot_ts(n):
    return dt.datetime(2026, 6, 1) + dt.timedelta(days=n - 1)


TRACKED = ("name", "description", "price")


def ref_differs(a, b):
    return any(a[c] is not None and b[c] is not None and a[c] != b[c] for c in TRACKED)


def ns_differs(a, b):
    return any(a[c] != b[c] for c in TRACKED)


def scd2_fold(landing, standard=False):
    history, staged_last = [], None
    for n in landing.loads:
        staged = product_load(landing, n)
        if staged is None:
            continue
        staged_last = (n, staged)
        ts = snapshot_ts(n)
        before = [dict(h) for h in history]
        for h in history:
            s = staged.get(h["product_id"])
            if h["end_date"] is None and s is not None and (ns_differs(h, s) if standard else ref_differs(h, s)):
                h["end_date"] = ts
        new = []
        for pid in sorted(staged):
            s = staged[pid]
            if standard:
                opened = [h for h in before if h["product_id"] == pid and h["end_date"] is None]
                add = not opened or ns_differs(opened[0], s)
            else:
                add = all(ref_differs(s, h) for h in before if h["product_id"] == pid)
            if add:
                new.append(dict(s, start_date=ts, end_date=None))
        for row in new:
            row["surrogate_key"] = len(history) + 1
            history.append(row)
    return history, staged_last


def scd3_fold(landing, standard=False):
    table = {}
    for n in landing.loads:
        staged = product_load(landing, n)
        if staged is None:
            continue
        for pid, s in staged.items():
            cur = table.get(pid)
            if cur is None:
                table[pid] = {"product_id": pid, **{f"previous_{c}": None for c in TRACKED}, **{c: s[c] for c in TRACKED}}
            elif not standard or ns_differs(cur, s):
                table[pid] = {"product_id": pid, **{f"previous_{c}": cur[c] for c in TRACKED}, **{c: s[c] for c in TRACKED}}
    return table


def contact_history(landing):
    """Textbook type-2 history of contacts over loads without bad pages or missing paths."""
    versions, open_rows = [], {}
    for n in landing.loads:
        if page_problem(landing.pages_of(n)) or any(missing_path(e, r) for e in ORDER for r in landing.of(e, n)):
            continue
        latest = {}
        for r in sorted(landing.of("contacts", n), key=lambda r: (r["page_no"], r["pos"])):
            if line_ok("contacts", r):
                k = key(r["id"])
                latest[k] = {c: prop(r, c)[1] for c in ("firstname", "lastname", "email")}
        ts = snapshot_ts(n)
        for k, row in latest.items():
            cur = open_rows.get(k)
            if cur is None or any(cur[c] != row[c] for c in row):
                if cur is not None:
                    cur["end_date"] = ts
                new = dict(row, contact_id=k, start_date=ts, end_date=None)
                versions.append(new)
                open_rows[k] = new
    return versions


def quarantine_fold(landing):
    """(entity, load_no, record_id, reason) of every line set aside."""
    tables = {e: {} for e in ORDER}
    keys = {"contacts": "contact_id", "companies": "company_id", "deals": "deal_id", "products": "product_id", "line_items": "line_item_id"}
    fks = {"deals": [("contact_id", "contacts"), ("company_id", "companies")], "line_items": [("deal_id", "deals"), ("product_id", "products")]}
    status = {p["page_id"]: p["status_code"] for p in landing.pages}
    out = []
    for n in landing.loads:
        for e in ORDER:
            kept = []
            for r in landing.of(e, n):
                reason = None
                if status.get(r["page_id"]) != 200:
                    reason = "status"
                elif missing_path(e, r):
                    reason = "path"
                elif not line_ok(e, r):
                    reason = "type"
                else:
                    row = stored(e, r)
                    if any(row[c] is not None and row[c] not in tables[p] for c, p in fks.get(e, [])):
                        reason = "foreign_key"
                if reason:
                    out.append({"entity": e, "load_no": n, "record_id": r["record_id"], "reason": reason})
                else:
                    kept.append(r)
            for r in sorted(kept, key=lambda r: (r["page_no"], r["pos"])):
                row = stored(e, r)
                tables[e][row[keys[e]]] = row
    return out
