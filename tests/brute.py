"""Plain-Python statements of the payload rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = ["product_id", "visit_date", "line_size", "employer_id", "shop_id"]
_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_NUM = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")

BAD = object()


def _load(text):
    try:
        return json.loads(text)
    except ValueError:
        pass
    try:
        return json.loads(text.replace("'", '"'))
    except ValueError:
        return BAD


def _conv(field, v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return BAD
    if field == "visit_date":
        if not isinstance(v, str) or not _DATE.match(v):
            return BAD
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return BAD
    if field == "line_size":
        if isinstance(v, (int, float)):
            return float(v)
        return float(v) if _NUM.match(v) else BAD
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and _INT.match(v):
        n = int(v)
    else:
        return BAD
    return n if -(1 << 63) <= n < (1 << 63) else BAD


def classify(text):
    """(status, rows_in, records) of one payload text."""
    if text is None:
        return "not_json", None, None
    t = text.strip()
    if not t:
        return "not_json", None, None
    val = _load(t)
    if val is BAD:
        return "not_json", None, None
    if not isinstance(val, list) or any(not isinstance(e, dict) for e in val):
        return "not_array", None, None
    recs = []
    for e in val:
        rec = tuple(_conv(f, e.get(f)) for f in FIELDS)
        if any(x is BAD for x in rec):
            return "bad_value", len(val), None
        recs.append(rec)
    return "ok", len(val), recs


def apply_in_order(visits, payloads):
    """Sequential application; visits: {id: five-tuple}; payloads: [(pid, action, text)].

    Returns {(five-tuple, payload_id, record_no or None): count} of survivors
    and per-payload deleted counts.
    """
    live = {vid: (rec, None, None) for vid, rec in visits.items()}
    next_id = max(visits, default=0) + 1
    deleted = {}
    for pid, action, text in sorted({p[0]: p for p in payloads}.values()):
        status, _, recs = classify(text)
        if status != "ok":
            continue
        if action == "write":
            for i, r in enumerate(recs, 1):
                live[next_id] = (r, pid, i)
                next_id += 1
        elif action == "delete":
            keys = {r for r in recs if all(x is not None for x in r)}
            gone = [vid for vid, (rec, _, _) in live.items() if rec in keys]
            for vid in gone:
                del live[vid]
            deleted[pid] = len(gone)
    from collections import Counter
    return Counter((rec, p, r) for rec, p, r in live.values()), deleted


def apply_patches(log, patches, classify):
    """Sequential patch application.

    log: list of dicts with id, dt, launched, gen_records, source_tables,
    extra_columns_length_limit; patches: [(patch_id, received_at, text)];
    classify(text) -> (status, sets_l, l, sets_g, g).  Returns
    {patch_id: (launched, gen_records, extra_columns_length_limit, source_tables, dt)}.
    """
    versions = [dict(v, _order=(v["dt"], 0, v["id"])) for v in log]
    out = {}
    seen = set()
    for pid, at, text in sorted(patches, key=lambda p: p[0]):
        if pid in seen:
            continue
        seen.add(pid)
        status, sl, lv, sg, gv = classify(text)
        if status != "ok":
            continue
        cands = [v for v in versions if v["dt"] <= at]
        if not cands:
            continue
        base = max(cands, key=lambda v: v["_order"])
        new = dict(base)
        new["launched"] = lv if sl else base["launched"]
        new["gen_records"] = gv if sg else base["gen_records"]
        new["dt"] = at
        new["_order"] = (at, 1, pid)
        versions.append(new)
        out[pid] = (new["launched"], new["gen_records"], new["extra_columns_length_limit"],
                    new["source_tables"], at)
    return out
