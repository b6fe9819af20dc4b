"""Declared schemas of the input tables and a reader for their Parquet files.

Each table is one Parquet data set named ``<name>.parquet`` inside a data
folder. Reading with a declared schema skips schema inference and merging, so
a feed of many files opens without touching every footer first, and a file
with a drifting column type fails loudly instead of silently changing a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The arrivals feed as it lands: one row per delivered line.
ARRIVALS = (
    "poe string, country string, date string, arrivals bigint, "
    "arrivals_male bigint, arrivals_female bigint, loaded_at timestamp"
)
ARRIVALS_COLUMNS = [
    "poe", "country", "date", "arrivals", "arrivals_male", "arrivals_female", "loaded_at",
]
# Entry points (points of entry) with location and mode of transport.
POE = "poe string, state string, lat double, long double, type string, abb string, iso string"
# Country metadata; a code may be listed under two continents.
COUNTRIES = (
    "Continent_Name string, Continent_Code string, Country_Name string, "
    "Two_Letter_Country_Code string, Three_Letter_Country_Code string, Country_Number int"
)
# Fallback region of a three-letter country code.
REGION_MAP = "country string, region string"
# Tourism-related sectors of the output table.
SECTORS = "method string, sector string, desc_en string"
# Catalogue of sector codes with labels in two languages.
GDP_LOOKUP = "method string, code string, desc_en string, desc_bm string"
# Quarterly output by sector, every column as delivered text.
GDP = "series string, date string, sector string, value string, method string"
GDP_COLUMNS = ["series", "date", "sector", "value", "method"]

SCHEMAS = {
    "arrivals": ARRIVALS,
    "poe": POE,
    "countries": COUNTRIES,
    "region_map": REGION_MAP,
    "sectors": SECTORS,
    "gdp_lookup": GDP_LOOKUP,
    "gdp": GDP,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table's Parquet data set inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_small_splits(spark: SparkSession, most: str = "32m") -> None:
    """Bound what a task reads of Parquet files to `most` bytes. The feed takes some
    twenty times its file size as rows, so that the default of 128 MB makes tasks spill."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", most)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table, with its declared schema when it has one."""
    use_small_splits(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """The input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
