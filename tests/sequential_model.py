"""A literal, single-process model of the sales load used to check the Spark jobs.

It follows the written rules record by record and file by file, with Python's
json, datetime and hashlib; the Spark code computes the same results set-based.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

REGIONS = {"North", "South", "East", "West"}
# The Unicode White_Space characters.
WS = "\t\n\x0b\x0c\r \x85\xa0                　"
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FORMATS = ["%Y/%m/%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S",
           "%Y-%m-%d %H:%M:%S", "%m-%d-%Y", "%Y-%m-%d"]


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def raw_record(payload: str) -> dict:
    obj = json.loads(payload, parse_float=str, parse_int=str, parse_constant=str)
    assert isinstance(obj, dict)
    prod = obj.get("product")
    prod = prod if isinstance(prod, dict) else {}
    return {
        "transaction_id": text_of(obj.get("transaction_id")),
        "customer_id": text_of(obj.get("customer_id")),
        "product_id": text_of(prod.get("id")),
        "product_name": text_of(prod.get("name")),
        "product_category": text_of(prod.get("category")),
        "product_price": text_of(prod.get("price")),
        "quantity": text_of(obj.get("quantity")),
        "discount": text_of(obj.get("discount")),
        "date": text_of(obj.get("date")),
        "region": text_of(obj.get("region")),
        "discount_present": obj.get("discount") is not None,
    }


def clean(s):
    if s is None:
        return None
    s = s.strip(WS)
    return s or None


def number(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def initcap(s):
    if s is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in s.split(" "))


def parse_date(s):
    if s is None:
        return None
    t = re.sub(f"[{WS}]+", " ", s.strip(WS))
    for f in FORMATS:
        try:
            return dt.datetime.strptime(t, f)
        except ValueError:
            continue
    return None


def typed(raw: dict) -> dict:
    return {
        "transaction_id": clean(raw["transaction_id"]),
        "customer_id": (clean(raw["customer_id"]) or "").upper() or None,
        "product_id": (clean(raw["product_id"]) or "").upper() or None,
        "product_name": clean(raw["product_name"]),
        "category": clean(raw["product_category"]),
        "price": number(raw["product_price"]),
        "quantity": number(raw["quantity"]),
        "discount": number(raw["discount"]),
        "discount_present": raw["discount_present"],
        "transaction_date": parse_date(raw["date"]),
        "region": initcap(clean(raw["region"])),
    }


def r2(x):
    return round(x * 100) / 100


def rule_reasons(t: dict) -> list[str]:
    out = []
    for k, m in [("transaction_id", "missing transaction_id"), ("customer_id", "missing customer_id"),
                 ("product_id", "missing product_id"), ("product_name", "missing product_name"),
                 ("category", "missing product_category")]:
        if t[k] is None:
            out.append(m)
    p, q, d = t["price"], t["quantity"], t["discount"]
    if p is None or r2(p) <= 0:
        out.append("invalid price (null or <= 0)")
    if q is None or q <= 0 or q > 2147483647:
        out.append("invalid quantity (null or <= 0)")
    if q is not None and q != math.floor(q):
        out.append("non-integer quantity")
    if t["discount_present"] and (d is None or d < 0 or d > 1):
        out.append("invalid discount (not 0-1)")
    if t["transaction_date"] is None:
        out.append("unparseable date")
    if t["region"] not in REGIONS:
        out.append("invalid region")
    return out


def priced(t: dict) -> dict:
    unit = r2(t["price"])
    disc = t["discount"] if t["discount"] is not None else 0.0
    q = int(t["quantity"])
    gross = r2(q * unit)
    damt = r2(gross * disc)
    net = r2(gross - damt)
    text = json.dumps([t["customer_id"], t["product_id"], t["product_name"], t["category"], str(q),
                       f"{unit:.2f}", f"{disc:.4f}",
                       t["transaction_date"].strftime("%Y-%m-%d %H:%M:%S"), t["region"]],
                      ensure_ascii=False, separators=(",", ":"))
    return dict(t, quantity=q, unit_price=unit, discount=disc, gross_amount=gross,
                discount_amount=damt, net_amount=net,
                row_hash=hashlib.sha256(text.encode("utf-8")).hexdigest())


def judge_file(rows: list[dict]) -> list[dict]:
    """rows: dicts with source_file, row_num, payload; returns judged records."""
    out, seen = [], set()
    for r in sorted(rows, key=lambda r: r["row_num"]):
        t = typed(raw_record(r["payload"]))
        reasons = rule_reasons(t)
        rec = dict(t, source_file=r["source_file"], row_num=r["row_num"], raw_payload=r["payload"])
        if reasons:
            rec["reject_reason"] = "; ".join(reasons)
        elif t["transaction_id"] in seen:
            rec["reject_reason"] = "duplicate transaction_id within file"
        else:
            seen.add(t["transaction_id"])
            rec["reject_reason"] = None
            rec.update(priced(t))
        out.append(rec)
    return out


def load_feed(feed_rows: list[dict], fact: dict, dim_product: dict, dim_customer: dict,
              mark):
    """Sequential load.  fact: tid -> row dict; returns per-file stats."""
    files = {}
    for r in feed_rows:
        files.setdefault(r["source_file"], []).append(r)
    order = sorted(files, key=lambda f: (min(r["arrived_at"] for r in files[f]), f))
    stats = []
    for seq, f in enumerate(order, 1):
        judged = judge_file(files[f])
        good = [j for j in judged if j["reject_reason"] is None]
        new, changed, skipped = [], [], 0
        for g in good:
            old = fact.get(g["transaction_id"])
            if old is None:
                new.append(g)
            elif old["row_hash"] != g["row_hash"]:
                changed.append(g)
            else:
                skipped += 1
        late = sum(1 for g in new if mark is not None and g["transaction_date"] <= mark)
        mark_before = mark
        for g in new:
            fact[g["transaction_id"]] = dict(g, source_file=f, seq=seq, updated=False)
        for g in changed:
            fact[g["transaction_id"]] = dict(g, source_file=f, seq=seq, updated=True)
        write = new + changed
        for g in sorted(write, key=lambda g: (g["transaction_date"], g["row_num"])):
            dim_product[g["product_id"]] = (g["product_name"], g["category"], g["unit_price"])
        for g in write:
            cur = dim_customer.get(g["customer_id"])
            dim_customer[g["customer_id"]] = min(cur, g["transaction_date"]) if cur else g["transaction_date"]
        dates = [g["transaction_date"] for g in good]
        if dates:
            mark = max(dates) if mark is None else max(mark, max(dates))
        stats.append({"source_file": f, "rows_extracted": len(judged),
                      "rows_rejected": len(judged) - len(good), "rows_inserted": len(new),
                      "rows_updated": len(changed), "rows_skipped": skipped,
                      "missing_discounts": sum(1 for j in judged if not j["discount_present"]),
                      "mark_before": mark_before, "mark_after": mark, "late_rows": late})
    return stats
