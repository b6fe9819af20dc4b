"""How much text Spark hands to a Python worker at once."""

from pyspark.sql import SparkSession


def use_small_batches(spark: SparkSession, most: str = "4m") -> None:
    """Bound the session's batches to `most` bytes. By default they may have 64 MB, which
    take several times that in the memory of an executor and its Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)
