"""Fleet operations analytics on Spark.

Loads a trucking company's operational extracts into layered Parquet tables
(bronze, silver, gold), profiles and checks them with reusable data-quality
rules, cleanses them, models them as a star schema and answers questions about
drivers, routes, trucks, customers, fuel, maintenance and safety. Every job is a
DataFrame plan that Spark optimizes and runs in parallel.
"""

__all__ = ["specs"]
