"""Retail customer analytics on Spark.

From a table of apparel order lines the library builds point-in-time
purchase features and labels, rolling and monthly customer panels,
department preference ratings, category profiles and customer segments;
it trains and evaluates purchase-propensity models with MLlib and turns
their scores into campaign lists and A/B groups.

Every operator is a function from DataFrames to a DataFrame, so the work
stays in Spark's planner and runs on the cluster.
"""

__version__ = "0.1.0"
