"""Table sinks.  Every write is idempotent: rerunning a job replaces what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole result table, replacing an earlier run's output."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Create the table if missing; replace exactly the partitions present in ``df``.

    Dynamic partition overwrite makes a rerun of a date replace that date
    instead of appending to it, and leaves all other dates untouched.  Rows
    are gathered by partition, and a large partition is split over tasks.
    """
    (df.hint("rebalance", *map(F.col, partition_cols)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def recorded(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, or no rows if nothing has been written there yet; any other trouble is an error."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def export_csv(df: DataFrame, path: str, encoding: str = "UTF-8", sep: str = ",") -> None:
    """Export a result as delimited text with a header, for spreadsheet users."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).option("encoding", encoding).csv(path)
