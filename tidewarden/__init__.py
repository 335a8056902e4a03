"""tidewarden: governed table loads on Spark.

Read raw files, conform them to declared tables, check data-quality rules that
warn, exclude rows or stop a load, then merge into master tables or replace
partitions of transaction tables while keeping audit columns, cell-level change
history and a violations table. Everything is expressed with Spark DataFrames.
"""

__version__ = "0.1.0"
