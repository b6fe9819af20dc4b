"""The series job: quarterly arrivals aligned with headline output.

Each side is summed per calendar quarter first (one small row per quarter),
then the sides are joined on the quarter. Growth, rebasing and the fitted
line run over those few aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions.dates import parse_day, quarter_start
from portflow.functions.numbers import sum_plain
from portflow.operators.windows import growth_by_rows, rebase_index
from portflow.plans.feed import dated, sum0
from portflow.sources.tables import Tables


def quarterly_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrivals per calendar quarter over usable days."""
    return dated(arrivals).groupBy(quarter_start("day").alias("Quarter")).agg(
        sum0("arrivals").alias("Tourist_Arrivals")
    )


def headline_quarters(gdp: DataFrame, series: str = "abs", sector: str = "p0") -> DataFrame:
    """Headline output per quarter: exact series and sector, any method; a
    value counts only when it is a plain decimal (0 when none count)."""
    rows = gdp.where((F.col("series") == series) & (F.col("sector") == sector)).withColumn(
        "day", parse_day("date")
    )
    return (
        rows.where(F.col("day").isNotNull())
        .groupBy(quarter_start("day").alias("Quarter"))
        .agg(F.coalesce(sum_plain("value"), F.lit(0.0)).alias("GDP"))
    )


def aligned(arrivals: DataFrame, gdp: DataFrame, with_growth: bool = False) -> DataFrame:
    """Quarters present on both sides with GDP and arrivals; ``with_growth``
    adds each side's growth over four rows, taken before the join."""
    a = quarterly_arrivals(arrivals)
    g = headline_quarters(gdp)
    if with_growth:
        a = a.withColumn("Tourism_YoY_pct", growth_by_rows("Tourist_Arrivals", "Quarter", 4))
        g = g.withColumn("GDP_YoY_pct", growth_by_rows("GDP", "Quarter", 4))
    j = g.join(a, "Quarter", "inner")
    cols = [
        "Quarter",
        F.year("Quarter").cast("int").alias("Year"),
        F.col("GDP").cast("double").alias("GDP"),
        "Tourist_Arrivals",
    ]
    if with_growth:
        cols += ["Tourism_YoY_pct", "GDP_YoY_pct"]
    return j.select(*cols)


def quarterly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned quarterly arrivals and headline output (scatter plot input)."""
    t = Tables(spark, data_dir)
    return aligned(t.arrivals, t.gdp)


def quarterly_series_with_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned series with each side's year-on-year growth."""
    t = Tables(spark, data_dir)
    return aligned(t.arrivals, t.gdp, with_growth=True)


def rebased(series: DataFrame) -> DataFrame:
    """Both sides rebased so the first shared quarter is 100."""
    return series.select(
        F.col("Quarter").alias("qtr"),
        rebase_index("Tourist_Arrivals", "Quarter").alias("arrivals_idx"),
        rebase_index("GDP", "Quarter").alias("gdp_idx"),
    )


def indexed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and headline output rebased to 100 at the first shared quarter."""
    return rebased(quarterly_series(spark, data_dir))


def row_growth(series: DataFrame) -> DataFrame:
    """Quarter-on-quarter growth of both sides, by row position."""
    return series.select(
        F.col("Quarter").alias("qtr"),
        growth_by_rows("Tourist_Arrivals", "Quarter").alias("tourism_growth"),
        growth_by_rows("GDP", "Quarter").alias("gdp_growth"),
    )


def headline_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """QoQ growth of arrivals and headline output for the line chart."""
    return row_growth(quarterly_series(spark, data_dir))


def linear_fit(series: DataFrame) -> DataFrame:
    """Pearson correlation and least-squares line GDP = intercept + slope * arrivals."""
    x = F.col("Tourist_Arrivals").cast("double")
    y = F.col("GDP")
    stats = series.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.corr(y, x).alias("r"),
        F.regr_slope(y, x).alias("b"),
        F.regr_intercept(y, x).alias("a"),
    )
    usable = (F.col("n") >= 2) & (F.col("vx") > 0)
    return stats.select(
        "n",
        F.when(usable & (F.col("vy") > 0), F.col("r")).alias("correlation"),
        F.when(usable, F.col("b")).alias("slope"),
        F.when(usable, F.col("a")).alias("intercept"),
    )


def arrivals_gdp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of the linear relation between quarterly arrivals and output."""
    return linear_fit(quarterly_series(spark, data_dir))


def undated_share(arrivals: DataFrame, gdp: DataFrame) -> DataFrame:
    """Rows of each quarterly series with no usable period, and their total."""
    a = arrivals.where(parse_day("date").isNull()).agg(
        F.count(F.lit(1)).alias("n_rows"), sum0("arrivals").cast("double").alias("total")
    ).select(F.lit("arrivals").alias("source"), "n_rows", "total")
    g = (
        gdp.where((F.col("series") == "abs") & (F.col("sector") == "p0") & parse_day("date").isNull())
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(sum_plain("value"), F.lit(0.0)).alias("total"),
        )
        .select(F.lit("gdp").alias("source"), "n_rows", "total")
    )
    return a.unionByName(g)


def null_period_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each quarterly series falls in no period."""
    t = Tables(spark, data_dir)
    return undated_share(t.arrivals, t.gdp)
