"""Checks and audit queries match their SQL over the same tables."""

import datetime as dt

import pytest

from ledgerline.operators import quality as Q
from ledgerline.plans import audit as A

from .helpers import duck, same_rows, spark_rows

CASES = [
    (A.check_publish_lengths, A.CHECK_PUBLISH_LENGTHS_SQL),
    (A.check_store_constraints, A.CHECK_STORE_CONSTRAINTS_SQL),
    (A.check_primary_keys, A.CHECK_PRIMARY_KEYS_SQL),
    (A.check_foreign_keys, A.CHECK_FOREIGN_KEYS_SQL),
    (A.reject_reason_counts, A.REJECT_REASON_COUNTS_SQL),
    (A.top_reject_reasons, A.TOP_REJECT_REASONS_SQL),
    (A.rejects_by_run_reason, A.REJECTS_BY_RUN_REASON_SQL),
    (A.customer_run_summary, A.CUSTOMER_RUN_SUMMARY_SQL),
    (A.run_history, A.RUN_HISTORY_SQL),
    (A.table_row_counts, A.TABLE_ROW_COUNTS_SQL),
    (A.purge_customer_audit, A.PURGE_CUSTOMER_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    same_rows(spark_rows(query(spark, folder)), duck(folder, sql))


def test_retention_boundary(spark):
    as_of = dt.datetime(2024, 6, 1, 12, 0, 0)
    rows = [(1, as_of - dt.timedelta(days=90)), (2, as_of - dt.timedelta(days=90, microseconds=1)),
            (3, None), (4, as_of)]
    df = spark.createDataFrame(rows, "error_id bigint, logged_at timestamp")
    kept = sorted(r.error_id for r in Q.retained(df, "logged_at", as_of, 90).collect())
    assert kept == [1, 3, 4]
