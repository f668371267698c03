"""Reports match their SQL statement over the same tables."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.reports import customer_retention, unknown_region_customers, warehouse_discount_by_region
from ledgerline.plans import reports as P

from .helpers import duck, same_rows, spark_rows

CASES = [
    (P.sales_by_region_category, P.SALES_BY_REGION_CATEGORY_SQL),
    (P.top_products, P.TOP_PRODUCTS_SQL),
    (P.monthly_sales_trend, P.MONTHLY_SALES_TREND_SQL),
    (P.discount_by_region, P.DISCOUNT_BY_REGION_SQL),
    (P.high_value_count, P.HIGH_VALUE_COUNT_SQL),
    (P.high_value_by_region, P.HIGH_VALUE_BY_REGION_SQL),
    (P.revenue_by_region, P.REVENUE_BY_REGION_SQL),
    (P.dashboard_kpis, P.DASHBOARD_KPIS_SQL),
    (P.loyalty_by_region, P.LOYALTY_BY_REGION_SQL),
    (P.sales_ytd, P.SALES_YTD_SQL),
    (P.sales_detail, P.SALES_DETAIL_SQL),
    (P.customer_retention, P.CUSTOMER_RETENTION_SQL),
    (P.unknown_region_customers, P.UNKNOWN_REGION_CUSTOMERS_SQL),
    (P.warehouse_monthly_sales_trend, P.WAREHOUSE_MONTHLY_SALES_TREND_SQL),
    (P.warehouse_discount_by_region, P.WAREHOUSE_DISCOUNT_BY_REGION_SQL),
    (P.warehouse_high_value_count, P.WAREHOUSE_HIGH_VALUE_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    same_rows(spark_rows(query(spark, folder)), duck(folder, sql))


def test_warehouse_mean_discount_is_rounded_once(spark):
    """A mean of 12.3449999975 percent is below the half, however close."""
    rate = F.when(F.col("id") == 0, F.lit("0.123449")).otherwise(F.lit("0.123450")).cast("decimal(9,6)")
    one = F.lit(1).cast("decimal(19,4)")
    facts = spark.range(40_000).select(F.lit("North").alias("region"), rate.alias("discount"), one.alias("discount_amount"), one.alias("gross_amount"))
    assert warehouse_discount_by_region(facts).first().avg_discount_pct == 12.34
    assert warehouse_discount_by_region(facts.filter("id > 0")).first().avg_discount_pct == 12.35


def test_retention_counts_months_over_the_year_and_no_earlier_sales(spark):
    customers = spark.sql("""SELECT * FROM VALUES ('A', TIMESTAMP_NTZ'2023-12-31 23:00:00'), ('B', TIMESTAMP_NTZ'2023-12-01 00:00:00')
                             AS t(customer_id, first_seen_date)""")
    facts = spark.sql("""SELECT * FROM VALUES ('A', TIMESTAMP_NTZ'2024-01-01 00:00:00', 1.5D), ('A', TIMESTAMP_NTZ'2024-01-31 00:00:00', 2D),
                         ('B', TIMESTAMP_NTZ'2023-11-30 23:59:59', 4D), ('a', TIMESTAMP_NTZ'2024-01-01 00:00:00', 8D)
                         AS t(customer_id, transaction_date, net_amount)""")
    assert spark_rows(customer_retention(customers, facts)) == [("2023-12", 1, 2, 1, 0.5, 3.5)]


def test_no_region_is_suggested_on_a_tie(spark):
    customers = spark.sql("SELECT * FROM VALUES ('A', 'Unknown', 1L), ('B', 'Unknown', 2L), ('C', 'Unknown', 3L), ('D', 'East', 4L) "
                          "AS t(customer_id, region, loyalty_points)")
    facts = spark.sql("""SELECT * FROM VALUES ('A', 'East', 0.1D), ('A', 'East', 0.2D), ('A', 'West', 0.3D), ('A', 'North', 0.1D),
                         ('B', 'East', 0.1D), ('B', 'West', 0.2D), ('D', 'East', 1D) AS t(customer_id, region, net_amount)""")
    same_rows(spark_rows(unknown_region_customers(customers, facts)), [("A", 1, 4, None), ("B", 2, 2, "West"), ("C", 3, 0, None)])
