"""Jobs of the retail load: sales files, product snapshots, catalogue documents and posts.

Each public job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw
landed tables as Parquet, and returns a DataFrame.
"""
