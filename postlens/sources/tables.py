"""Readers for the input tables, each a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from `source_dir`, oldest first, using the schema of table `name`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
