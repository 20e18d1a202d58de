"""starmine: star-schema warehousing and data mining as Spark DataFrame jobs.

Subpackages
-----------
sources     readers for the raw source tables and for the text formats the jobs accept
functions   column expressions shared by the jobs (date keys, Unicode trimming, casing)
operators   DataFrame-in, DataFrame-out building blocks (versioning, checks, OLAP,
            binning, association rules, classifiers, clustering, graph ranking, sketches)
plans       the end-to-end jobs over the hotel and college warehouses and their mining inputs
streaming   Structured Streaming variants of the incremental loads
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
