"""A literal, single-process model of the customer load used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def record(payload: str) -> dict:
    raw = json.loads(payload, parse_float=str, parse_int=str, parse_constant=str)
    typed = json.loads(payload)
    pts = typed.get("loyalty_points")
    if pts is None:
        points, invalid = 0, False
    elif type(pts) is int and -2**63 <= pts < 2**63:
        points, invalid = pts, False
    else:
        points, invalid = None, True
    out = {k: _text(raw.get(k)) for k in ("customer_id", "customer_name", "email", "region", "join_date")}
    out.update(loyalty_points=points, points_invalid=invalid, raw_record=payload[:4000])
    return out


_DATES = [(r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{4}/\d{2}/\d{2}$", "%Y/%m/%d"),
          (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "%Y-%m-%dT%H:%M:%SZ")]


def join_date(s):
    if s is None:
        return None
    s = s.strip(" ")
    for pat, fmt in _DATES:
        if re.match(pat, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def clean(rec: dict) -> dict:
    def trim(v):
        return v.strip(" ") if v is not None else None

    cid = trim(rec["customer_id"])
    cid = cid.upper() if cid else None
    name = trim(rec["customer_name"])
    name = name[:100] if name else "Unknown"
    email = trim(rec["email"]) or None
    region = trim(rec["region"]) or "Unknown"
    pts = rec["loyalty_points"]
    if rec["points_invalid"]:
        reason = "Invalid loyalty_points type/value"
    elif cid is None:
        reason = "Missing customer_id"
    elif pts < 0:
        reason = "Negative loyalty points"
    elif email is not None and (len(email) > 254 or "." not in email or email.find("@") < 1):
        reason = "Invalid email"
    else:
        reason = None
    return {"customer_id": cid, "customer_name": name, "email": email, "region": region,
            "join_date": join_date(rec["join_date"]), "loyalty_points": pts, "error_reason": reason}


def load(feed_rows: list[dict], master: dict) -> dict:
    files = {}
    for r in feed_rows:
        files.setdefault(r["source_file"], []).append(r)
    order = sorted(files, key=lambda f: (min(r["arrived_at"] for r in files[f]), f))
    for f in order:
        winners = {}
        for r in sorted(files[f], key=lambda r: r["row_num"]):
            c = clean(record(r["payload"]))
            if c["error_reason"] is None:
                winners[c["customer_id"]] = c
        for cid, c in winners.items():
            attrs = {k: c[k] for k in ("customer_name", "email", "region", "join_date", "loyalty_points")}
            master[cid] = dict(master.get(cid, {}), customer_id=cid, **attrs)
    return master
