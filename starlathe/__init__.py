"""starlathe: raw files to checked, query-ready star schemas on Spark.

The package is a library of DataFrame operators (``operators``), column
functions (``functions``), readers and writers (``sources``), incremental and
streaming loads (``streaming``) and the domain jobs built from them
(``plans``).  Every job takes DataFrames or paths and returns a DataFrame;
Catalyst plans the work and nothing passes whole through the driver.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
