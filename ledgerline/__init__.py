"""ledgerline: a PySpark engine for loading and analysing sales and customer data.

Raw JSON feeds are cleaned, validated and quarantined, then merged into a star
schema (fact_sales, dim_product, dim_customer) with hash-based change detection,
a high-water mark, run audits and a shared warehouse publish.  Reports run on the
resulting tables.  Everything is expressed with the DataFrame API so that it
scales out with the cluster.
"""

__version__ = "0.1.0"
