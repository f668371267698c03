"""Reports over a folder holding the local star, customer master and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..session import prepare
from ..sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)


SALES_BY_REGION_CATEGORY_SQL = """
SELECT f.region, p.category, count(*)::BIGINT AS transactions,
       sum(f.quantity)::BIGINT AS units_sold,
       round(sum(f.net_amount::DECIMAL(18,2)), 2)::DOUBLE AS total_sales
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.region, p.category
ORDER BY f.region, total_sales DESC
"""


def sales_by_region_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by sale region and current product category."""
    return R.sales_by_region_category(_t(spark, folder, "fact_sales"),
                                      _t(spark, folder, "dim_product"))


TOP_PRODUCTS_SQL = """
WITH per AS (
  SELECT f.product_id, sum(f.quantity)::BIGINT AS units_sold,
         round(sum(f.net_amount::DECIMAL(18,2)), 2) AS rev
  FROM fact_sales f GROUP BY f.product_id),
top AS (
  SELECT per.product_id, p.product_name, p.category, units_sold, rev
  FROM per JOIN dim_product p ON per.product_id = p.product_id
  ORDER BY rev DESC, per.product_id LIMIT 5)
SELECT product_id, product_name, category, units_sold, rev::DOUBLE AS total_revenue,
       round(100 * rev / sum(rev) OVER (), 1)::DOUBLE AS share_of_top5_pct
FROM top ORDER BY total_revenue DESC, product_id
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five products with the highest net revenue and their share of the five."""
    return R.top_products(_t(spark, folder, "fact_sales"), _t(spark, folder, "dim_product"))


MONTHLY_SALES_TREND_SQL = """
WITH m AS (
  SELECT strftime(transaction_date, '%Y-%m') AS sales_month, count(*)::BIGINT AS transactions,
         round(sum(net_amount::DECIMAL(18,2)), 2) AS total
  FROM fact_sales GROUP BY 1),
l AS (SELECT *, lag(total) OVER (ORDER BY sales_month) AS prev FROM m)
SELECT sales_month, transactions, total::DOUBLE AS total_sales,
       CASE WHEN prev <> 0 THEN round((total - prev) * 100 / prev, 1) END::DOUBLE AS mom_change_pct
FROM l ORDER BY sales_month
"""


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net sales with month-over-month change."""
    return R.monthly_sales_trend(_t(spark, folder, "fact_sales"))


DISCOUNT_BY_REGION_SQL = """
SELECT region,
       round(100 * avg(discount::DECIMAL(20,12)), 2)::DOUBLE AS avg_discount_pct,
       CASE WHEN sum(gross_amount::DECIMAL(18,2)) <> 0 THEN
         round(100 * sum(discount_amount::DECIMAL(18,2)) / sum(gross_amount::DECIMAL(18,2)), 2)
       END::DOUBLE AS value_weighted_discount_pct
FROM fact_sales GROUP BY region
ORDER BY avg_discount_pct DESC, region
"""


def discount_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Average and value-weighted discount percentage per sale region."""
    return R.discount_by_region(_t(spark, folder, "fact_sales"))


HIGH_VALUE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE net_amount > 1000)::BIGINT AS transactions_over_1000 FROM fact_sales
"""


def high_value_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sales with net amount above 1,000."""
    return R.high_value_count(_t(spark, folder, "fact_sales"))


HIGH_VALUE_BY_REGION_SQL = """
SELECT region, count(*)::BIGINT AS transactions_over_1000
FROM fact_sales WHERE net_amount > 1000 GROUP BY region
ORDER BY transactions_over_1000 DESC, region
"""


def high_value_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sales above 1,000 net per sale region."""
    return R.high_value_by_region(_t(spark, folder, "fact_sales"))


REVENUE_BY_REGION_SQL = """
SELECT region, round(sum(net_amount::DECIMAL(18,2)), 2)::DOUBLE AS net_revenue
FROM fact_sales GROUP BY region ORDER BY net_revenue DESC, region
"""


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per sale region."""
    return R.revenue_by_region(_t(spark, folder, "fact_sales"))


DASHBOARD_KPIS_SQL = """
WITH s AS (SELECT sum(net_amount::DECIMAL(18,2)) AS net, count(DISTINCT transaction_id) AS n,
                  count(*) FILTER (WHERE net_amount > 1000) AS over FROM fact_sales),
c AS (SELECT count(DISTINCT customer_id) AS customers, sum(loyalty_points) AS points
      FROM customer_master)
SELECT round(coalesce(s.net, 0), 2)::DOUBLE AS total_sales, s.n::BIGINT AS transactions,
       CASE WHEN s.n > 0 THEN round(s.net / s.n, 2) END::DOUBLE AS average_sale,
       s.over::BIGINT AS transactions_over_1000, c.customers::BIGINT AS total_customers,
       coalesce(c.points, 0)::BIGINT AS total_loyalty_points
FROM s, c
"""


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline dashboard measures in one row."""
    return R.dashboard_kpis(_t(spark, folder, "fact_sales"), _t(spark, folder, "customer_master"))


LOYALTY_BY_REGION_SQL = """
WITH g AS (SELECT region, count(*)::BIGINT AS customers, sum(loyalty_points)::BIGINT AS points
           FROM customer_master GROUP BY region)
SELECT region, customers, points,
       CASE WHEN sum(points) OVER () <> 0 THEN
         round(100 * points::DECIMAL(38,4) / sum(points) OVER (), 2) END::DOUBLE AS share_pct
FROM g ORDER BY points DESC, region
"""


def loyalty_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty points per customer region with share of all points."""
    return R.loyalty_by_region(_t(spark, folder, "customer_master"))


SALES_YTD_SQL = """
WITH d AS (SELECT transaction_date::DATE AS day, sum(net_amount::DECIMAL(18,2)) AS daily
           FROM fact_sales GROUP BY 1)
SELECT day, round(daily, 2)::DOUBLE AS daily_sales,
       round(sum(daily) OVER (PARTITION BY year(day) ORDER BY day
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)::DOUBLE AS ytd_sales
FROM d ORDER BY day
"""


def sales_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net sales with the year-to-date running total."""
    return R.sales_ytd(_t(spark, folder, "fact_sales"))


SALES_DETAIL_SQL = """
SELECT f.transaction_id, f.transaction_date, f.region, f.customer_id, f.product_id,
       p.product_name, p.category, f.quantity, f.unit_price, f.discount, f.gross_amount,
       f.net_amount AS total_value
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_customer c ON f.customer_id = c.customer_id
"""


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalised sales detail with current product and customer rows."""
    return R.sales_detail(_t(spark, folder, "fact_sales"), _t(spark, folder, "dim_product"),
                          _t(spark, folder, "dim_customer"))


CUSTOMER_RETENTION_SQL = """
WITH cohort AS (SELECT customer_id, date_trunc('month', first_seen_date) AS first_month FROM dim_customer),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM cohort GROUP BY 1),
bought AS (
  SELECT first_month, date_diff('month', first_month, date_trunc('month', f.transaction_date)) AS months_since,
         customer_id, f.net_amount::DECIMAL(18,2) AS net
  FROM fact_sales f JOIN cohort USING (customer_id))
SELECT strftime(first_month, '%Y-%m') AS cohort_month, months_since::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id)::DOUBLE / cohort_size AS retention, sum(net)::DOUBLE AS net_sales
FROM bought JOIN sizes USING (first_month) WHERE months_since >= 0
GROUP BY first_month, months_since, cohort_size
ORDER BY cohort_month, months_since
"""


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers first seen in a month buy again in each later month, and for how much."""
    return R.customer_retention(_t(spark, folder, "dim_customer"), _t(spark, folder, "fact_sales"))


UNKNOWN_REGION_CUSTOMERS_SQL = """
WITH g AS (SELECT customer_id, region, count(*) AS n, sum(net_amount::DECIMAL(18,2)) AS net
           FROM fact_sales GROUP BY ALL),
best AS (SELECT customer_id, region FROM (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY net DESC) AS place FROM g)
         WHERE place = 1),
suggested AS (SELECT customer_id, min(region) AS region FROM best GROUP BY 1 HAVING count(*) = 1),
counted AS (SELECT customer_id, sum(n) AS n FROM g GROUP BY 1)
SELECT m.customer_id, m.loyalty_points, coalesce(c.n, 0)::BIGINT AS transactions, s.region AS suggested_region
FROM customer_master m LEFT JOIN counted c USING (customer_id) LEFT JOIN suggested s USING (customer_id)
WHERE m.region = 'Unknown'
"""


def unknown_region_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Work list of customers without a region, each with the region where they buy most."""
    return R.unknown_region_customers(_t(spark, folder, "customer_master"), _t(spark, folder, "fact_sales"))


WAREHOUSE_MONTHLY_SALES_TREND_SQL = """
WITH m AS (
  SELECT strftime(transaction_date, '%Y-%m') AS sales_month, count(*)::BIGINT AS transactions,
         round(sum(net_amount), 2)::DECIMAL(38,2) AS total_sales
  FROM warehouse_fact GROUP BY 1),
l AS (SELECT *, lag(total_sales) OVER (ORDER BY sales_month) AS prev FROM m)
SELECT sales_month, transactions, total_sales,
       CASE WHEN prev <> 0 THEN round((total_sales - prev) * 100 / prev, 1) END::DOUBLE AS mom_change_pct
FROM l ORDER BY sales_month
"""


def warehouse_monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trend on the warehouse fact in exact decimal money."""
    return R.warehouse_monthly_sales_trend(_t(spark, folder, "warehouse_fact"))


WAREHOUSE_DISCOUNT_BY_REGION_SQL = """
SELECT region, round(100 * avg(discount), 2)::DOUBLE AS avg_discount_pct,
       CASE WHEN sum(gross_amount) <> 0 THEN
         round(100 * sum(discount_amount) / sum(gross_amount), 2) END::DOUBLE
         AS value_weighted_discount_pct
FROM warehouse_fact GROUP BY region ORDER BY avg_discount_pct DESC, region
"""


def warehouse_discount_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Discount percentages per region on the warehouse fact."""
    return R.warehouse_discount_by_region(_t(spark, folder, "warehouse_fact"))


WAREHOUSE_HIGH_VALUE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE net_amount > 1000)::BIGINT AS transactions_over_1000
FROM warehouse_fact
"""


def warehouse_high_value_count(spark: SparkSession, folder: str) -> DataFrame:
    """Published sales above 1,000 net."""
    return R.warehouse_high_value_count(_t(spark, folder, "warehouse_fact"))
