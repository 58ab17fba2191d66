"""Ready-made discovery jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the tables, builds the
collection it needs and returns the answer as a lazy DataFrame.
"""
