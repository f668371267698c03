"""Customer parsing, validation and the set-based load against a literal model."""

import datetime as dt
import os

import pytest

from ledgerline.operators import customers as C
from ledgerline.plans import customer_load as CL
from ledgerline.sources.tables import read_table

from . import customer_model as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_records_and_validation(spark, folder):
    feed = read_table(spark, folder, "customer_feed")
    rows = {(r.source_file, r.row_num): r.payload for r in feed.collect()}
    recs = {(r.source_file, r.row_num): r.asDict() for r in C.customer_feed_records(feed).collect()}
    vals = {(r.source_file, r.row_num): r.asDict() for r in C.validate_customer_records(feed).collect()}
    assert set(recs) == set(rows) == set(vals)
    for key, payload in rows.items():
        e = M.record(payload)
        g = recs[key]
        for k, v in e.items():
            assert g[k] == v, (key, k, g[k], v)
        ec = M.clean(e)
        gv = vals[key]
        for k, v in ec.items():
            assert gv[k] == v, (key, k, gv[k], v)


def test_load_matches_model(spark, folder):
    feed = [r.asDict() for r in read_table(spark, folder, "customer_feed").collect()]
    master = {r.customer_id: r.asDict() for r in read_table(spark, folder, "customer_master").collect()}
    expected = M.load(feed, {k: dict(v) for k, v in master.items()})
    got = {r.customer_id: r.asDict() for r in CL.load_customer_feed(spark, folder).collect()}
    assert set(got) == set(expected)
    for cid, e in expected.items():
        g = got[cid]
        for k in ("customer_name", "email", "region", "join_date", "loyalty_points"):
            assert g[k] == e[k], (cid, k, g[k], e[k])
        if cid in master:
            assert g["loaded_at"] == master[cid]["loaded_at"]


def test_metrics_add_up(spark, folder):
    for r in CL.customer_file_metrics(spark, folder).collect():
        assert r.rows_read == r.rows_rejected + r.rows_staged
        assert r.rows_rejected == r.bad_points + r.missing_id + r.negative_points + r.bad_email


def _feed(spark, payloads):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("f1.json", i + 1, ts, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "source_file string, row_num int, arrived_at timestamp, payload string")


def test_strict_points_and_email_rules(spark):
    # Made-up customer records covering the point and email edge cases.
    payloads = [
        '{"customer_id": "c1", "loyalty_points": 12, "email": "a.b@c"}',
        '{"customer_id": "c2", "loyalty_points": null, "email": "@a.b"}',
        '{"customer_id": "c3", "loyalty_points": "12", "email": "a@b"}',
        '{"customer_id": "c4", "loyalty_points": 1.0}',
        '{"customer_id": "c5", "loyalty_points": 1e2}',
        '{"customer_id": "c6", "loyalty_points": true}',
        '{"customer_id": "c7", "loyalty_points": 9223372036854775808}',
        '{"customer_id": " ", "loyalty_points": [1], "email": ""}',
        '{"customer_id": null, "loyalty_points": -5}',
        '{"customer_id": "c8", "loyalty_points": -5, "email": "' + "x" * 250 + '@e.com"}',
        '{"customer_id": "c9", "email": ""}',
    ]
    got = [(r.customer_id, r.loyalty_points, r.error_reason, r.email) for r in
           C.validate_customer_records(_feed(spark, payloads)).orderBy("row_num").collect()]
    assert got == [
        ("C1", 12, None, "a.b@c"),
        ("C2", 0, "Invalid email", "@a.b"),
        ("C3", None, "Invalid loyalty_points type/value", "a@b"),
        ("C4", None, "Invalid loyalty_points type/value", None),
        ("C5", None, "Invalid loyalty_points type/value", None),
        ("C6", None, "Invalid loyalty_points type/value", None),
        ("C7", None, "Invalid loyalty_points type/value", None),
        (None, None, "Invalid loyalty_points type/value", None),
        (None, -5, "Missing customer_id", None),
        ("C8", -5, "Negative loyalty points", "x" * 250 + "@e.com"),
        ("C9", 0, None, None),
    ]


@pytest.mark.parametrize("query,sql", [
    (CL.customer_feed_records, CL.CUSTOMER_FEED_RECORDS_SQL),
    (CL.validate_customer_records, CL.VALIDATE_CUSTOMER_RECORDS_SQL),
    (CL.customer_file_metrics, CL.CUSTOMER_FILE_METRICS_SQL),
], ids=["records", "validate", "metrics"])
def test_customer_queries_match_sql(spark, folder, query, sql):
    from .helpers import duck, same_rows, spark_rows
    same_rows(spark_rows(query(spark, folder)), duck(folder, sql))


def _files(spark, *files):
    """One customer file a day; the records are made up for the tests."""
    rows = [(f"{n}.json", i + 1, dt.datetime(2024, 1, 1 + n), p) for n, payloads in enumerate(files) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "source_file string, row_num int, arrived_at timestamp, payload string")


def _named(cid, name):
    return f'{{"customer_id": "{cid}", "customer_name": "{name}", "email": "{name}@x.y"}}'


def test_changes_by_feed_follow_a_load_file_by_file(spark, folder):
    master = {r.customer_id: r.asDict() for r in read_table(spark, folder, "customer_master").collect()}
    arrived = {r.source_file: r.arrived_at for r in read_table(spark, folder, "customer_feed").collect()}
    files = {name: {} for name in arrived}
    for r in sorted(CL.validate_customer_records(spark, folder).collect(), key=lambda r: r.row_num):
        if r.error_reason is None:
            files[r.source_file][r.customer_id] = r.asDict()
    want = []
    for name in sorted(files, key=lambda f: (arrived[f], f)):
        known = [i for i in files[name] if i in master]
        nulled = sum(master[i][c] is not None and files[name][i][c] is None for i in known for c in ("email", "join_date"))
        want.append((name, arrived[name], len(files[name]) - len(known), len(known), nulled))
        master |= files[name]
    assert [tuple(r) for r in CL.customer_changes_by_feed(spark, folder).collect()] == want
