"""File exports and table formats."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark ships Avro as a module whose short name is not always registered; the
# data source class name always resolves when the module is on the class path.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small report as exactly one CSV file with a header line.

    Only for reports of bounded size (one row per rule, per file): the single
    output file is written by a single task.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def resolve_format(spark: SparkSession, fmt: str) -> str:
    if fmt.lower() == "avro":
        return AVRO_FORMAT
    return fmt


def store_table(df: DataFrame, path: str, fmt: str, options: dict[str, str] | None = None,
                partition_by: list[str] = (), num_files: int | None = None, mode: str = "errorifexists",
                number: Column | None = None) -> None:
    """Write a table in the named format, passing options through.

    With ``num_files``, rows are dealt evenly to so many files. ``number`` may give each row a
    whole number to deal it by: neighbours then stay in order and compress far better on their
    way than rows dealt at random.
    """
    if num_files is not None:
        df = deal(df, num_files, number)
    w = df.write.mode(mode).format(resolve_format(df.sparkSession, fmt)).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def deal(df: DataFrame, parts: int, number: Column | None = None) -> DataFrame:
    """``df`` in so many parts, by ``number`` if its first rows reach them all, else at random."""
    if number is not None:
        part = F.pmod(number, F.lit(parts)).cast("int")
        if df.select(part.alias("part")).limit(1000 * parts).distinct().count() == parts:
            return df.repartitionById(parts, part)
    return df.repartition(parts)


def read_table(spark: SparkSession, path: str, fmt: str, schema: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a stored table back with its declared schema."""
    return spark.read.format(resolve_format(spark, fmt)).options(**(options or {})).schema(schema).load(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read a Parquet table, or return None if nothing has been written at ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
