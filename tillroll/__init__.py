"""tillroll: a layered retail data warehouse on Apache Spark.

Raw shop orders, sales lines and purchase orders are audited against
declarative quality rules, cleansed into a star schema of five dimensions and
three facts, and summarised into seven reporting marts. Every transformation is
a function from DataFrames to DataFrames built from Spark's own operators.
"""
