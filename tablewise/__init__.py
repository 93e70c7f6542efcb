"""tablewise: cleaning, exploring and profiling large tables with Spark.

Every operator is a plain function from DataFrame to DataFrame (or Column to
Column) built from Spark's own expressions, so Catalyst can prune columns, push
filters into the scan and choose the physical plan.  The loan and churn
recipes in :mod:`tablewise.plans` compose these operators into the jobs a data
team runs on landed loan files and telecom churn exports.
"""

__version__ = "0.1.0"
