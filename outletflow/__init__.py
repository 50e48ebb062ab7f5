"""outletflow: partner-sales analytics on Apache Spark.

A seller ships goods to partner outlets on delivery notes and the outlets
report their monthly sales back. This package turns those four tables
(outlet sales, delivery note lines, the outlet master and the product catalog)
into revenue, unit and distinct-product reports by outlet, town, partner tag,
month and product hierarchy; finds product codes missing from the catalog;
checks the raw lines for quality problems; keeps reusable summaries for
drill-down dashboards; and moves data in and out through JDBC and CSV.

Every operator is a function from DataFrames to a DataFrame, written with the
DataFrame API so Catalyst prunes columns, pushes filters into the scans and
picks the join strategy.
"""

__version__ = "0.1.0"
