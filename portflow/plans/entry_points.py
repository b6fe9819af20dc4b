"""Entry-point analyses: busiest entry points, map points, ranks and modes.

Every analysis aggregates the feed first (partial and final aggregation by
entry point and period), then works on the small aggregated rows: joins with
the entry-point table are broadcast and windows run over at most one row per
entry point and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.functions.dates import month_start, quarter_index, quarter_start
from portflow.functions.numbers import format_count, mercator_x, mercator_y, ratio, sqrt_scale
from portflow.functions.text import clean_label
from portflow.operators.joins import bounded_broadcast
from portflow.operators.windows import growth_calendar, rank_desc, stack_bounds, value_periods_back
from portflow.plans.feed import attach_poe, clean_country, dated, in_years, mode_of, sum0
from portflow.sources.tables import Tables

# Caption texts of the bar chart: the featured entry point and the two
# description lines shown for it and for any other leader.
FEATURED_POE = "Bangunan Sultan Iskandar"
FEATURED_TEXT = "It is the busiest land crossing linking Malaysia and Singapore."
OTHER_TEXT = "It is main land connection between Malaysia and Thailand."


def poe_year_totals(arrivals: DataFrame) -> DataFrame:
    """Arrivals per (poe, year) over usable days; a null poe is its own group."""
    return dated(arrivals).groupBy("poe", "year").agg(sum0("arrivals").alias("total"))


def rank_entry_points(totals: DataFrame, poe: DataFrame, year: int = 2023, k: int = 10) -> DataFrame:
    """Ranks (poe, year, total) rows: the k largest totals of ``year``, ties
    kept, with type, cleaned state and the largest total of any year."""
    with_max = totals.withColumn("GlobalMax", F.max("total").over(Window.partitionBy()))
    ranked = (
        with_max.where(F.col("year") == year)
        .withColumn("rank", rank_desc("total"))
        .where(F.col("rank") <= k)
    )
    out = attach_poe(ranked, poe, "type", "state")
    return out.select(
        "poe",
        F.col("total").cast("long").alias("TotalArrivals"),
        "type",
        "state",
        clean_label("state").alias("StateClean"),
        "rank",
        F.col("GlobalMax").cast("long").alias("GlobalMax"),
    )


def busiest_entry_points(arrivals: DataFrame, poe: DataFrame, year: int = 2023, k: int = 10) -> DataFrame:
    """The entry points with the k largest totals of ``year``, ties kept.

    ``GlobalMax`` is the largest (poe, year) total over all years. Both come
    from one aggregation of the feed; the rank and the maximum are windows over
    the aggregated rows only.
    """
    return rank_entry_points(poe_year_totals(arrivals), poe, year, k)


def top_entry_points(spark: SparkSession, data_dir: str, year: int = 2023, k: int = 10) -> DataFrame:
    """The busiest entry points of a year with type, cleaned state, rank and
    the all-years peak, for the bar chart."""
    t = Tables(spark, data_dir)
    return busiest_entry_points(t.arrivals, t.poe, year, k)


def leader_captions(
    top: DataFrame,
    year: int,
    featured_poe: str = FEATURED_POE,
    featured_text: str = FEATURED_TEXT,
    other_text: str = OTHER_TEXT,
) -> DataFrame:
    """Caption lines for the rank-1 rows of ``busiest_entry_points``."""
    return top.where(F.col("rank") == 1).select(
        "poe",
        F.lit(f"Top POE ({year})").alias("titleLine"),
        F.col("poe").alias("nameLine"),
        F.concat(
            format_count("TotalArrivals"), F.lit(" arrivals • "), F.coalesce(F.col("type"), F.lit(""))
        ).alias("metaLine"),
        F.when(F.col("poe") == F.lit(featured_poe), F.lit(featured_text))
        .otherwise(F.lit(other_text))
        .alias("descLine"),
    )


def top_entry_summary(
    spark: SparkSession,
    data_dir: str,
    year: int = 2023,
    featured_poe: str = FEATURED_POE,
    featured_text: str = FEATURED_TEXT,
    other_text: str = OTHER_TEXT,
) -> DataFrame:
    """Caption lines for the busiest entry point of the year (several on ties)."""
    t = Tables(spark, data_dir)
    top = busiest_entry_points(t.arrivals, t.poe, year, 1)
    return leader_captions(top, year, featured_poe, featured_text, other_text)


def map_points(arrivals: DataFrame, poe: DataFrame, year: int = 2023) -> DataFrame:
    """Located entry points with the year's arrivals, Mercator coordinates and
    a square-root symbol size between 30 and 1200."""
    totals = in_years(arrivals, year, year).groupBy("poe").agg(sum0("arrivals").alias("arrivals_total"))
    located = (
        attach_poe(totals, poe, "lat", "long", "type", "state")
        .where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    )
    peak = F.max("arrivals_total").over(Window.partitionBy())
    return located.select(
        "poe",
        "arrivals_total",
        "lat",
        "long",
        "type",
        "state",
        mercator_x("long").alias("x"),
        mercator_y("lat").alias("y"),
        sqrt_scale(F.col("arrivals_total"), peak, 30.0, 1200.0).alias("size"),
    )


def entry_point_map(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Symbol-map points: located entry points with the year's arrivals."""
    t = Tables(spark, data_dir)
    return map_points(t.arrivals, t.poe, year)


def busiest_by_type(arrivals: DataFrame, poe: DataFrame, k: int = 5) -> DataFrame:
    """Per year and entry type, the entry points with the k largest totals."""
    typed = poe.where(F.col("type").isNotNull()).select("poe", mode_of("type").alias("type"))
    totals = dated(arrivals).where(F.col("poe").isNotNull()).groupBy("poe", "year").agg(
        sum0("arrivals").alias("total")
    )
    joined = attach_poe(totals, typed, "type").where(F.col("type").isNotNull())
    ranked = joined.withColumn("rank", rank_desc("total", by=["year", "type"]))
    return ranked.where(F.col("rank") <= k).select("year", "type", "poe", "total", "rank")


def top_entry_points_by_type(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The busiest entry points of each type in each year, ties kept."""
    t = Tables(spark, data_dir)
    return busiest_by_type(t.arrivals, t.poe, k)


def yearly_rank_change(arrivals: DataFrame) -> DataFrame:
    """Each entry point's rank per year and the places moved since last year."""
    totals = poe_year_totals(arrivals).where(F.col("poe").isNotNull())
    ranked = totals.withColumn("rank", rank_desc("total", by=["year"]))
    prev = value_periods_back("rank", "year", 1, by=["poe"]).cast("int")
    return ranked.select(
        "poe", "year", "total", "rank", prev.alias("prev_rank")
    ).withColumn("rank_change", (F.col("prev_rank") - F.col("rank")).cast("int"))


def entry_point_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rank of each entry point and its move since the previous year."""
    return yearly_rank_change(Tables(spark, data_dir).arrivals)


def peak_years(arrivals: DataFrame) -> DataFrame:
    """Each entry point's busiest year (earliest on ties) and its total."""
    totals = poe_year_totals(arrivals).where(F.col("poe").isNotNull())
    best = F.struct(F.col("total"), (-F.col("year")).alias("neg_year"))
    return totals.groupBy("poe").agg(
        F.max_by("year", best).alias("peak_year"),
        F.max("total").alias("peak_total"),
        F.count(F.lit(1)).cast("int").alias("years_active"),
    )


def entry_point_peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry point's busiest year and its total."""
    return peak_years(Tables(spark, data_dir).arrivals)


def unlocated(arrivals: DataFrame, poe: DataFrame) -> DataFrame:
    """Entry points without a full coordinate, with the arrivals they carry."""
    missing = poe.where(F.col("lat").isNull() | F.col("long").isNull()).select("poe", "state", "type")
    totals = (
        dated(arrivals)
        .join(
            bounded_broadcast(missing.select(F.col("poe").alias("__poe"))),
            F.col("poe") == F.col("__poe"),
            "left_semi",
        )
        .groupBy("poe")
        .agg(sum0("arrivals").alias("arrivals"))
    )
    return (
        missing.join(totals, "poe", "left")
        .select("poe", "state", "type", F.coalesce(F.col("arrivals"), F.lit(0)).cast("long").alias("arrivals"))
    )


def unlocated_entry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry points the map cannot draw, with the arrivals they hide."""
    t = Tables(spark, data_dir)
    return unlocated(t.arrivals, t.poe)


def state_totals(arrivals: DataFrame, poe: DataFrame) -> DataFrame:
    """Arrivals per (state, year) and the number of entry points used."""
    rows = attach_poe(dated(arrivals), poe, "state")
    return rows.groupBy("state", "year").agg(
        sum0("arrivals").alias("arrivals"), F.count_distinct("poe").alias("n_entry_points")
    )


def state_arrivals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly arrivals per state of entry with the entry points used."""
    t = Tables(spark, data_dir)
    return state_totals(t.arrivals, t.poe)


def country_counts(arrivals: DataFrame) -> DataFrame:
    """Distinct cleaned country codes and rows per (poe, year)."""
    rows = dated(arrivals).where(F.col("poe").isNotNull())
    return rows.groupBy("poe", "year").agg(
        F.count_distinct(clean_country()).alias("n_countries"), F.count(F.lit(1)).alias("n_rows")
    )


def distinct_countries_by_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct source countries each entry point receives per year."""
    return country_counts(Tables(spark, data_dir).arrivals)


def gender_consistency(arrivals: DataFrame) -> DataFrame:
    """Per (poe, year): rows, rows with all three counts, rows whose gender
    counts do not add up to the total, and the summed absolute gap."""
    rows = dated(arrivals).where(F.col("poe").isNotNull())
    checked = (
        F.col("arrivals").isNotNull() & F.col("arrivals_male").isNotNull() & F.col("arrivals_female").isNotNull()
    )
    gap = F.abs(F.col("arrivals_male") + F.col("arrivals_female") - F.col("arrivals"))
    return rows.groupBy("poe", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(checked, F.lit(1))).alias("n_checked"),
        F.count(F.when(checked & (gap != 0), F.lit(1))).alias("n_mismatch"),
        sum0(F.when(checked, gap)).cast("long").alias("abs_gap"),
    )


def gender_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often gender counts fail to add up, per entry point and year."""
    return gender_consistency(Tables(spark, data_dir).arrivals)


def _typed_rows(arrivals: DataFrame, poe: DataFrame) -> DataFrame:
    types = poe.select("poe", mode_of("type").alias("type"))
    return attach_poe(dated(arrivals), types, "type")


def monthly_by_type(arrivals: DataFrame, poe: DataFrame) -> DataFrame:
    """Monthly arrivals and gender totals by entry type (null type kept)."""
    rows = _typed_rows(arrivals, poe).withColumn("month", month_start("day"))
    return rows.groupBy("month", "type").agg(
        sum0("arrivals").alias("arrivals"),
        sum0("arrivals_male").alias("male"),
        sum0("arrivals_female").alias("female"),
    )


def monthly_arrivals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals and gender totals by entry-point type."""
    t = Tables(spark, data_dir)
    return monthly_by_type(t.arrivals, t.poe)


def type_order():
    """Stack order of entry types: Air, Land, Sea, then others by name, null last."""
    known = F.when(F.col("type") == "Air", 0).when(F.col("type") == "Land", 1).when(F.col("type") == "Sea", 2)
    rank = F.when(F.col("type").isNull(), 4).otherwise(F.coalesce(known, F.lit(3)))
    return [rank, F.col("type")]


def type_shares(arrivals: DataFrame, poe: DataFrame) -> DataFrame:
    """Each entry type's share of the year's arrivals with stacked bounds."""
    totals = _typed_rows(arrivals, poe).groupBy("year", "type").agg(sum0("arrivals").alias("arrivals"))
    year_total = F.sum("arrivals").over(Window.partitionBy("year"))
    shares = totals.withColumn("share", ratio(F.col("arrivals"), year_total))
    lower, upper = stack_bounds("share", type_order(), by=["year"])
    return shares.select("year", "type", "arrivals", "share", lower.alias("lower"), upper.alias("upper"))


def entry_type_shares_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry-point type's share of the year's arrivals, stacked."""
    t = Tables(spark, data_dir)
    return type_shares(t.arrivals, t.poe)


def recovery_by_type(arrivals: DataFrame, poe: DataFrame, base_year: int = 2019) -> DataFrame:
    """Quarterly arrivals by entry type as a percentage of the same quarter of
    ``base_year``. The base comes from a window over the type and quarter of
    the year, so no self-join is needed."""
    rows = _typed_rows(arrivals, poe).withColumn("quarter", quarter_start("day"))
    totals = rows.groupBy("type", "quarter").agg(sum0("arrivals").alias("arrivals"))
    same_quarter = Window.partitionBy("type", F.quarter("quarter"))
    base = F.max(F.when(F.year("quarter") == base_year, F.col("arrivals"))).over(same_quarter)
    return totals.select(
        "type",
        "quarter",
        "arrivals",
        base.alias(f"base_{base_year}"),
    ).withColumn("recovery_pct", ratio(F.col("arrivals"), F.col(f"base_{base_year}")) * 100)


def recovery_by_entry_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly arrivals by entry type against the same quarter of 2019."""
    t = Tables(spark, data_dir)
    return recovery_by_type(t.arrivals, t.poe)


def quarterly_growth_by_poe(arrivals: DataFrame) -> DataFrame:
    """Quarterly arrivals per entry point with growth against the previous
    calendar quarter and the same quarter a year earlier (no gap bridging)."""
    rows = dated(arrivals).where(F.col("poe").isNotNull()).withColumn("quarter", quarter_start("day"))
    totals = rows.groupBy("poe", "quarter").agg(sum0("arrivals").alias("arrivals"))
    qi = quarter_index("quarter")
    return totals.select(
        "poe",
        "quarter",
        "arrivals",
        growth_calendar("arrivals", qi, 1, by=["poe"]).alias("qoq_pct"),
        growth_calendar("arrivals", qi, 4, by=["poe"]).alias("yoy_pct"),
    )


def calendar_growth_by_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly arrivals per entry point with calendar QoQ and YoY growth."""
    return quarterly_growth_by_poe(Tables(spark, data_dir).arrivals)


def state_shares(arrivals: DataFrame, poe: DataFrame) -> DataFrame:
    """Each known entry point's arrivals and share of its state's yearly
    arrivals (entry points missing from the entry-point table are left out)."""
    rows = attach_poe(dated(arrivals).where(F.col("poe").isNotNull()), poe, "state").where(
        F.col("state").isNotNull()
    )
    totals = rows.groupBy("state", "year", "poe").agg(sum0("arrivals").alias("arrivals"))
    state_total = F.sum("arrivals").over(Window.partitionBy("state", "year"))
    return totals.withColumn("share", ratio(F.col("arrivals"), state_total))


def entry_point_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry point's share of its state's yearly arrivals (map drill-down)."""
    t = Tables(spark, data_dir)
    return state_shares(t.arrivals, t.poe)
