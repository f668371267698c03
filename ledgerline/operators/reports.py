"""Sales, product, trend, discount and loyalty reports.

Sales and revenue always mean ``net_amount``.  Money is summed as exact
decimals and rounded half away from zero only at the end.  Every report
aggregates before it joins, so joins see one row per group instead of one per
sale, and hot products or customers are absorbed by map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import mean_amount, percent_change, percent_of, sum_cents

HIGH_VALUE_THRESHOLD = 1000


def _money(total) -> F.Column:
    return F.round(total, 2).cast("double")


def sales_by_region_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Transactions, units and net sales per sale region and current product category."""
    per_product = (fact.groupBy("region", "product_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.col("quantity").cast("bigint")).alias("units"),
                        sum_cents(F.col("net_amount")).alias("net")))
    categories = product.select("product_id", "category")
    return (per_product.join(categories, "product_id", "inner")
            .groupBy("region", "category")
            .agg(F.sum("n").cast("bigint").alias("transactions"),
                 F.sum("units").cast("bigint").alias("units_sold"),
                 _money(F.sum("net")).alias("total_sales"))
            .orderBy(F.col("region"), F.col("total_sales").desc(), F.col("category")))


def top_products(fact: DataFrame, product: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest net revenue and each one's share of the k."""
    per_product = (fact.groupBy("product_id")
                   .agg(F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
                        F.round(sum_cents(F.col("net_amount")), 2).alias("revenue")))
    names = product.select("product_id", "product_name", "category")
    top = (per_product.join(names, "product_id", "inner")
           .orderBy(F.col("revenue").desc(), F.col("product_id")).limit(k))
    # The window spans at most k rows.
    whole = Window.partitionBy()
    return (top.withColumn("share_of_top5_pct",
                           percent_of(F.col("revenue"), F.sum("revenue").over(whole), 1))
            .select("product_id", "product_name", "category",
                    F.col("units_sold").cast("bigint").alias("units_sold"),
                    F.col("revenue").cast("double").alias("total_revenue"),
                    "share_of_top5_pct")
            .orderBy(F.col("total_revenue").desc(), F.col("product_id")))


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Transactions and exact net sales per calendar month that has sales."""
    return (fact.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("sales_month"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.round(sum_cents(F.col("net_amount")), 2).alias("total")))


def with_month_over_month(monthly: DataFrame, total_col: str = "total") -> DataFrame:
    """Add ``mom_change_pct`` against the closest earlier month that has sales.

    One row per month, so the single ordered window stays tiny at any scale.
    """
    # A sale without a date forms a NULL month; it sorts after the real months.
    previous = F.lag(total_col).over(Window.orderBy(F.col("sales_month").asc_nulls_last()))
    return monthly.withColumn("mom_change_pct", percent_change(F.col(total_col), previous, 1))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Monthly net sales and transactions with month-over-month change."""
    return (with_month_over_month(monthly_totals(fact))
            .select("sales_month", F.col("transactions").cast("bigint").alias("transactions"),
                    F.col("total").cast("double").alias("total_sales"), "mom_change_pct")
            .orderBy(F.col("sales_month").asc_nulls_last()))


def discount_by_region(fact: DataFrame) -> DataFrame:
    """Mean discount and value-weighted discount, as percentages, per sale region."""
    gross = sum_cents(F.col("gross_amount"))
    agg = (fact.groupBy("region")
           .agg(F.avg(F.col("discount").cast("decimal(20,12)")).alias("mean_discount"),
                sum_cents(F.col("discount_amount")).alias("discounts"),
                gross.alias("gross")))
    return (agg.select(
        "region",
        F.round(F.col("mean_discount") * 100, 2).cast("double").alias("avg_discount_pct"),
        percent_of(F.col("discounts"), F.col("gross"), 2).alias("value_weighted_discount_pct"))
        .orderBy(F.col("avg_discount_pct").desc(), F.col("region")))


def high_value_count(fact: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Number of sales with net amount strictly above the threshold."""
    # Filtering first lets the scan push the predicate down to Parquet.
    return (fact.filter(F.col("net_amount") > threshold)
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions_over_1000")))


def high_value_by_region(fact: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Per sale region, the number of sales above the threshold; regions with none are absent."""
    return (fact.filter(F.col("net_amount") > threshold)
            .groupBy("region").agg(F.count(F.lit(1)).cast("bigint").alias("transactions_over_1000"))
            .orderBy(F.col("transactions_over_1000").desc(), F.col("region")))


def revenue_by_region(fact: DataFrame) -> DataFrame:
    """Net revenue per sale region, largest first."""
    return (fact.groupBy("region").agg(_money(sum_cents(F.col("net_amount"))).alias("net_revenue"))
            .orderBy(F.col("net_revenue").desc(), F.col("region")))


def dashboard_kpis(fact: DataFrame, customers: DataFrame,
                   threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Headline measures in one row.

    Each side is reduced to one row by its own aggregation (a distinct count
    over one table needs no row expansion), then the two rows are stacked and
    folded into one, so no join is needed.
    """
    sales = fact.agg(
        sum_cents(F.col("net_amount")).alias("net"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_if(F.col("net_amount") > threshold).alias("over"),
        F.lit(None).cast("bigint").alias("customers"),
        F.lit(None).cast("bigint").alias("points"))
    people = customers.agg(
        F.lit(None).cast("decimal(38,2)").alias("net"),
        F.lit(None).cast("bigint").alias("transactions"),
        F.lit(None).cast("bigint").alias("over"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("loyalty_points").cast("bigint")).alias("points"))
    agg = sales.unionByName(people).agg(*[F.max(c).alias(c) for c in
                                          ("net", "transactions", "over", "customers", "points")])
    return agg.select(
        _money(F.coalesce(F.col("net"), F.lit(0))).alias("total_sales"),
        F.col("transactions").cast("bigint").alias("transactions"),
        mean_amount(F.col("net"), F.col("transactions")).alias("average_sale"),
        F.col("over").cast("bigint").alias("transactions_over_1000"),
        F.col("customers").cast("bigint").alias("total_customers"),
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("total_loyalty_points"))


def loyalty_by_region(customers: DataFrame) -> DataFrame:
    """Points per customer region as stored, with each region's share of all points."""
    per_region = (customers.groupBy("region")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                       F.sum(F.col("loyalty_points").cast("bigint")).cast("bigint").alias("points")))
    # One row per distinct region value: small next to the customer table.
    total = F.sum("points").over(Window.partitionBy())
    return (per_region.withColumn("share_pct", percent_of(F.col("points"), total, 2))
            .orderBy(F.col("points").desc(), F.col("region")))


def sales_ytd(fact: DataFrame) -> DataFrame:
    """Daily net sales and the running year-to-date total, restarting each year."""
    daily = (fact.groupBy(F.to_date("transaction_date").alias("day"))
             .agg(sum_cents(F.col("net_amount")).alias("daily")))
    ytd = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("ytd", F.sum("daily").over(ytd))
            .select("day", _money(F.col("daily")).alias("daily_sales"),
                    _money(F.col("ytd")).alias("ytd_sales"))
            .orderBy("day"))


def sales_detail(fact: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Each sale joined to its current product and customer rows; orphans are dropped."""
    return (fact.join(product.select("product_id", "product_name", "category"), "product_id")
            .join(customer.select("customer_id"), "customer_id")
            .select("transaction_id", "transaction_date", "region", "customer_id",
                    "product_id", "product_name", "category", "quantity", "unit_price",
                    "discount", "gross_amount", F.col("net_amount").alias("total_value")))


def _month_number(date: F.Column) -> F.Column:
    """Months since year 0, so that months can be counted by subtraction."""
    return F.year(date) * 12 + F.month(date)


def customer_retention(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per first-seen month and month after it, how many customers bought and for how much.

    Sales are summed per customer and month before they meet the customers, so a busy account is one row a month there.
    """
    first = customers.select("customer_id", _month_number(F.col("first_seen_date")).alias("first_month"),
                             F.date_format("first_seen_date", "yyyy-MM").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    bought = (fact.groupBy("customer_id", _month_number(F.col("transaction_date")).alias("month"))
              .agg(sum_cents(F.col("net_amount")).alias("net")))
    active = (bought.join(first, "customer_id").withColumn("months_since", F.col("month") - F.col("first_month"))
              .filter("months_since >= 0").groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("net").alias("net")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention"), _money(F.col("net")).alias("net_sales"))
            .orderBy("cohort_month", "months_since"))


def unknown_region_customers(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers of region Unknown, each with the sale region of their greatest net sales, if there is exactly one."""
    per_region = (fact.groupBy("customer_id", "region")
                  .agg(F.count(F.lit(1)).alias("n"), sum_cents(F.col("net_amount")).alias("net")))
    # Of the regions with the greatest sum, the first and the last by name: the same one unless several share it.
    first, last = F.min_by("region", F.struct(-F.col("net"), "region")), F.max_by("region", F.struct("net", "region"))
    sales = per_region.groupBy("customer_id").agg(F.sum("n").alias("transactions"), F.when(first == last, first).alias("suggested_region"))
    return (customers.filter(F.col("region") == "Unknown").select("customer_id", "loyalty_points").join(sales, "customer_id", "left")
            .select("customer_id", "loyalty_points", F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
                    "suggested_region"))


# -- warehouse reports: money is already exact decimal -----------------------------

def warehouse_monthly_sales_trend(wfact: DataFrame) -> DataFrame:
    """Monthly trend on the warehouse fact in exact decimal money."""
    monthly = (wfact.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("sales_month"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                    F.round(F.sum("net_amount"), 2).cast("decimal(38,2)").alias("total_sales")))
    return (with_month_over_month(monthly, "total_sales")
            .select("sales_month", "transactions", "total_sales", "mom_change_pct")
            .orderBy(F.col("sales_month").asc_nulls_last()))


def warehouse_discount_by_region(wfact: DataFrame) -> DataFrame:
    """Mean and value-weighted discount percentages on the warehouse fact."""
    agg = (wfact.groupBy("region")
           .agg((F.sum("discount") * 100).alias("discount_sum"),  # in percent, so that all six decimals count
                (F.count("discount") * 100).alias("discount_count"),
                F.sum("discount_amount").alias("discounts"),
                F.sum("gross_amount").alias("gross")))
    return (agg.select(
        "region",
        percent_of(F.col("discount_sum"), F.col("discount_count"), 2).alias("avg_discount_pct"),
        percent_of(F.col("discounts"), F.col("gross"), 2).alias("value_weighted_discount_pct"))
        .orderBy(F.col("avg_discount_pct").desc(), F.col("region")))


def warehouse_high_value_count(wfact: DataFrame,
                               threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Published sales with net amount strictly above the threshold (decimal compare)."""
    limit = F.lit(threshold).cast("decimal(19,4)")
    return (wfact.filter(F.col("net_amount") > limit)
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions_over_1000")))


def customers_with_sales(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Every customer with the number, exact sum and last date of their sales.

    Sales are summed per customer before the join, so a busy account is one row there.
    """
    sales = fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"), F.sum("net_amount").alias("net_sales"),
                                            F.max("transaction_date").alias("last_sale"))
    return (customers.select("customer_id", "customer_name", "region", "loyalty_points").join(sales, "customer_id", "left")
            .withColumns({"transactions": F.coalesce("transactions", F.lit(0).cast("bigint")),
                          "net_sales": F.coalesce("net_sales", F.lit(0).cast("decimal(29,4)"))}))
