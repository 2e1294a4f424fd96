"""riskbook: loan-portfolio and credit-risk analytics on Apache Spark.

The package turns raw loan files, change extracts, uploaded CSV files and
scoring requests into a typed loan book, a star schema with risk marts,
dashboard figures, a default model with its evaluation, batch and streaming
scores, and data-quality reports.  Every operator is a DataFrame -> DataFrame
function built from Spark SQL expressions, so Catalyst prunes, pushes down and
plans the work; jobs in :mod:`riskbook.plans` chain them and write tables.
"""

__version__ = "0.1.0"
