"""tidemark: sales analytics on Spark.

Lands raw client and purchase exports, cleans them rule by rule while
accounting for every rejected line, builds client, product and monthly sales
tables, publishes them as document collections, and answers reporting
queries over them. Every operator is a function from DataFrames to a lazy
DataFrame, so Catalyst plans whole chains at once.
"""

__version__ = "0.1.0"
