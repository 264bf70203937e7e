"""plumage: batch analytics for very wide, loosely typed observation tables on Spark.

The library computes each group's share of a measure's total, validates and
counts raw CSV lines, infers numeric and nominal columns with their value sets,
converts CSV to ARFF and reads ARFF back, draws reproducible keyed samples, and
trains and scores random forests.  Every job is a DataFrame plan: Spark does
the scanning, shuffling and aggregation; only schema-sized facts (column
names, kinds, model labels) ever reach the driver.
"""

__version__ = "0.1.0"
