"""The flow job: arrivals by year, region, country and entry point.

Rows with a usable day are joined to the entry-point table (state and type,
by exact name) and to the country metadata (by cleaned three-letter code),
then summed. Both dimensions are broadcast after a size check, so the feed is
scanned once and shuffled once, as partial sums, for the detail table.

A country code listed under two continents matches two metadata rows and is
counted in both regions, which the flow totals keep; ``deduped=True`` first
reduces the metadata to one row per code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.functions.numbers import format_count, format_fixed, ratio
from portflow.functions.text import normalize_key, short_name, super_region, truncate_label
from portflow.operators.aggregate import rollup_levels
from portflow.operators.clean import filter_choice, normalize_headers, resolve_aliases
from portflow.operators.joins import bounded_broadcast, one_per_key
from portflow.operators.topk import top_n_groups
from portflow.operators.windows import rank_desc, stack_bounds
from portflow.plans.feed import attach_poe, clean_country, dated, sum0
from portflow.sources.checked import checked_source
from portflow.sources.tables import Tables, read_table, table_path

DETAIL_KEYS = ["year", "region", "country", "country_label", "poe", "state"]
# Measures of the feed and the names of their sums.
MEASURES = {"arrivals": "total_arrivals", "arrivals_male": "male_arrivals", "arrivals_female": "female_arrivals"}
COUNTRY_ENTRY_KEYS = ["country", "country_label", "poe", "state"]

# Header synonyms of the country metadata: canonical name -> candidates, in
# the order they are tried (names compared after lower-casing).
COUNTRY_SYNONYMS: Mapping[str, Sequence[str]] = {
    "continent_name": ["continent_name", "continent", "continentname"],
    "three_letter_country_code": ["three_letter_country_code", "alpha_3_code", "iso3", "three_lett"],
    "country_name": ["country_name", "name", "country_n"],
}


def canonical_countries(countries: DataFrame) -> DataFrame:
    """Country metadata with normalised headers and synonyms resolved."""
    return resolve_aliases(normalize_headers(countries), COUNTRY_SYNONYMS)


def country_regions(countries: DataFrame, deduped: bool = False) -> DataFrame:
    """(key, region, label) per metadata row keyed by cleaned code.

    With ``deduped`` each code keeps one row: the smallest continent name, then
    the smallest country name.
    """
    meta = canonical_countries(countries).select(
        normalize_key("three_letter_country_code").alias("key"),
        F.col("continent_name").alias("region"),
        short_name("country_name").alias("label"),
        F.col("country_name").alias("name"),
    ).where(F.col("key") != "")
    if deduped:
        meta = one_per_key(meta, "key", ["region", "name"], key_name="__k").drop("__k")
    return meta.drop("name")


def flow_rows(
    arrivals: DataFrame,
    poe: DataFrame,
    countries: DataFrame | None = None,
    region_map: DataFrame | None = None,
    deduped: bool = False,
    with_type: bool = False,
) -> DataFrame:
    """Row-level flow facts with their keys, before summing."""
    return with_flow_keys(dated(arrivals), poe, countries, region_map, deduped, with_type)


def with_flow_keys(
    rows: DataFrame,
    poe: DataFrame,
    countries: DataFrame | None = None,
    region_map: DataFrame | None = None,
    deduped: bool = False,
    with_type: bool = False,
) -> DataFrame:
    """Adds the keys of the flow tables to rows with a poe, a country and a year.

    ``countries`` gives region (continent) and label; without it the region
    comes from ``region_map`` by exact cleaned code and the label is the code.
    A code without a region is 'Other'.
    """
    fields = ["state", "type"] if with_type else ["state"]
    rows = attach_poe(rows, poe, *fields).withColumn("country", clean_country())
    if countries is not None:
        meta = bounded_broadcast(country_regions(countries, deduped))
        rows = rows.join(meta, rows["country"] == meta["key"], "left").drop("key")
        label = F.coalesce(F.col("label"), F.col("country"))
    elif region_map is not None:
        regions = bounded_broadcast(region_map.select(F.col("country").alias("key"), "region"))
        rows = rows.join(regions, rows["country"] == regions["key"], "left").drop("key")
        label = F.col("country")
    else:
        rows = rows.withColumn("region", F.lit(None).cast("string"))
        label = F.col("country")
    return rows.withColumn("region", F.coalesce(F.col("region"), F.lit("Other"))).withColumn(
        "country_label", label
    )


def _keyed(rows: DataFrame) -> DataFrame:
    out = rows
    for k in DETAIL_KEYS:
        out = out.where(F.col(k).isNotNull())
    return out


def summarize_flow(rows: DataFrame) -> DataFrame:
    """One row per detail key with the sum of each measure that ``rows`` has; rows
    with a null key drop."""
    sums = [sum0(c).alias(name) for c, name in MEASURES.items() if c in rows.columns]
    return _keyed(rows).groupBy(*DETAIL_KEYS).agg(*sums)


def flow_inputs(spark: SparkSession, data_dir: str):
    """(arrivals, poe, countries or None, region map or None) of a data folder.

    The feed and the entry points are required: a missing one raises. The
    country metadata is used only when present with code, name and continent
    columns (names compared lower-cased); otherwise the region map is used
    when present.
    """
    def path(name: str) -> str:
        return table_path(data_dir, name)

    # The check needs the files' own columns, which a declared schema would hide.
    checked_source(spark, "arrivals", path("arrivals"), ["poe", "country", "date", "arrivals"])
    checked_source(spark, "poe", path("poe"), ["poe", "state"])
    arrivals, poe = read_table(spark, data_dir, "arrivals"), read_table(spark, data_dir, "poe")
    meta, _ = checked_source(spark, "countries", path("countries"), list(COUNTRY_SYNONYMS), required=False,
                             normalize=canonical_name)
    fallback = None
    if meta is None:
        fallback, _ = checked_source(spark, "region_map", path("region_map"), ["country", "region"], required=False)
    return arrivals, poe, meta, fallback


def canonical_name(name: str) -> str:
    n = name.strip().lower()
    for canonical, candidates in COUNTRY_SYNONYMS.items():
        if n in candidates:
            return canonical
    return n


def detail_from_tables(spark: SparkSession, data_dir: str, deduped: bool = False) -> DataFrame:
    arrivals, poe, meta, fallback = flow_inputs(spark, data_dir)
    return summarize_flow(flow_rows(arrivals, poe, meta, fallback, deduped=deduped))


def flow_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly arrivals by region, country and entry point with gender totals.

    Country metadata that is missing or incomplete is skipped in favour of
    the fallback region map."""
    return detail_from_tables(spark, data_dir)


def by_country_entry(detail: DataFrame) -> DataFrame:
    """Detail rolled up to (country, label, poe, state) over all years."""
    return detail.groupBy(*COUNTRY_ENTRY_KEYS).agg(F.sum("total_arrivals").alias("total_arrivals"))


def by_region(detail: DataFrame) -> DataFrame:
    """Detail rolled up to region over all years."""
    return detail.groupBy("region").agg(F.sum("total_arrivals").alias("total_arrivals"))


def flow_by_country_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total arrivals per country and entry point over all years."""
    return by_country_entry(flow_detail(spark, data_dir))


def flow_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total arrivals per region over all years."""
    return by_region(flow_detail(spark, data_dir))


def flow_detail_deduped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow detail with each code attached to one continent only."""
    return detail_from_tables(spark, data_dir, deduped=True)


def flow_detail_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow detail with regions from the fallback region map."""
    t = Tables(spark, data_dir)
    return summarize_flow(flow_rows(t.arrivals, t.poe, None, t.region_map))


def rollup(detail: DataFrame) -> DataFrame:
    """Detail, country-entry, region and grand totals in one grouping-sets pass."""
    levels = {
        "detail": DETAIL_KEYS,
        "country_entry": COUNTRY_ENTRY_KEYS,
        "region": ["region"],
        "total": [],
    }
    out = rollup_levels(detail, levels, "total_arrivals", "total_arrivals")
    return out.select("level", *DETAIL_KEYS, F.col("total_arrivals").cast("long"))


def flow_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All roll-up levels of the flow detail with a level marker."""
    return rollup(flow_detail(spark, data_dir))


def top_rows(detail: DataFrame, n: int = 8) -> DataFrame:
    """First ``n`` detail rows in published order, numbered from 1.

    ``orderBy().limit()`` keeps only ``n`` rows per task before the final
    merge, so no task sorts the whole detail.
    """
    order = [
        F.col("year").asc(),
        F.col("region").asc(),
        F.col("total_arrivals").desc(),
        *[F.col(c).asc() for c in ("country", "country_label", "poe", "state")],
    ]
    head = detail.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.select(pos.alias("position"), *detail.columns)


def flow_detail_top_rows(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The first rows of the flow detail in its published order."""
    return top_rows(flow_detail(spark, data_dir), n)


STACK_KEYS = ["country_label", "super_region"]


def mode_totals(rows: DataFrame) -> DataFrame:
    """Arrivals over all years per short country label, super-region and entry type.
    ``rows`` are ``flow_rows(..., with_type=True)``."""
    return (
        _keyed(rows)
        .groupBy(truncate_label("country_label", 15).alias("country_label"), super_region("region").alias("super_region"), "type")
        .agg(sum0("arrivals").alias("Total"))
    )


def countries_by_mode(rows: DataFrame, choice: str = "All", n: int = 3) -> DataFrame:
    """Countries with the n largest totals over all years, split by entry
    type, with stacked offsets. ``rows`` are ``flow_rows(..., with_type=True)``."""
    chosen = filter_choice(mode_totals(rows), "super_region", choice)
    ranked = top_n_groups(chosen, STACK_KEYS, "Total", n, "TotalCountry", "country_rank")
    start, end = stack_bounds("Total", [F.col("type").asc_nulls_first()], by=STACK_KEYS)
    return ranked.select(
        "country_label",
        "super_region",
        "type",
        "Total",
        F.col("TotalCountry").cast("long"),
        "country_rank",
        start.alias("start"),
        end.alias("end"),
    )


def top_countries_by_mode(spark: SparkSession, data_dir: str, choice: str = "All", n: int = 3) -> DataFrame:
    """Top countries over all years split by entry mode, for the stacked bars."""
    t = Tables(spark, data_dir)
    return countries_by_mode(flow_rows(t.arrivals, t.poe, t.countries, with_type=True), choice, n)


def country_caption(by_mode: DataFrame, choice: str = "All") -> DataFrame:
    """Sea, air and land totals, percentages and text of the rank-1 countries."""
    lead = by_mode.where(F.col("country_rank") == 1)
    sums = lead.groupBy("country_label", "super_region").agg(
        *[sum0(F.when(F.col("type") == m, F.col("Total"))).cast("long").alias(m) for m in ("Sea", "Air", "Land")]
    )
    total = F.col("Sea") + F.col("Air") + F.col("Land")
    out = sums.withColumn("TotalSum", total)
    for m in ("Sea", "Air", "Land"):
        out = out.withColumn(f"{m.lower()}_pct", ratio(F.col(m), F.col("TotalSum")) * 100)
    title = "All Regions" if choice == "All" else choice

    def pct(m: str):
        return format_fixed(F.round(F.col(f"{m.lower()}_pct"), 1), 1)

    pct_line = F.concat(
        F.lit("Sea "), pct("Sea"), F.lit("% • Air "), pct("Air"), F.lit("% • Land "), pct("Land"), F.lit("%")
    )
    return out.select(
        "country_label",
        "super_region",
        "Sea",
        "Air",
        "Land",
        "TotalSum",
        "sea_pct",
        "air_pct",
        "land_pct",
        F.lit(f"Top Country ({title})").alias("titleLine"),
        F.concat(format_count("TotalSum"), F.lit(" arrivals (all segments)")).alias("metaLine"),
        pct_line.alias("pctLine"),
    )


def top_country_summary(spark: SparkSession, data_dir: str, choice: str = "All", n: int = 3) -> DataFrame:
    """Caption of the top country: mode totals, percentages and text lines."""
    return country_caption(top_countries_by_mode(spark, data_dir, choice, n), choice)


def leading_countries(detail: DataFrame, k: int = 5) -> DataFrame:
    """Per (year, region), the countries with the k largest totals, ties kept."""
    g = detail.groupBy("year", "region", "country", "country_label").agg(
        F.sum("total_arrivals").alias("total")
    )
    ranked = g.withColumn("rank", rank_desc("total", by=["year", "region"]))
    return ranked.where(F.col("rank") <= k)


def top_countries_per_region_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The leading source countries of each region in each year, ties kept."""
    return leading_countries(flow_detail(spark, data_dir), k)


def countries_one_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country metadata reduced to one row per cleaned three-letter code."""
    c = Tables(spark, data_dir).countries
    keyed = c.withColumn("code", normalize_key("Three_Letter_Country_Code")).where(
        F.col("code").isNotNull() & (F.col("code") != "")
    )
    best = F.struct("Continent_Name", "Country_Name")
    return keyed.groupBy("code").agg(
        F.min_by("Continent_Name", best).alias("continent"),
        F.min_by("Country_Name", best).alias("country_name"),
        F.count(F.lit(1)).alias("n_listings"),
    ).select("code", "continent", "country_name", short_name("country_name").alias("short_name"), "n_listings")


def countries_canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country metadata with normalised, canonical column names."""
    return canonical_countries(Tables(spark, data_dir).countries)


def two_continent_codes(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Codes listed under two or more continents with the arrivals they carry."""
    listed = (
        countries.select(normalize_key("Three_Letter_Country_Code").alias("country"), "Continent_Name")
        .where(F.col("country").isNotNull() & (F.col("country") != ""))
        .groupBy("country")
        .agg(F.array_sort(F.collect_set("Continent_Name")).alias("continents"))
        .withColumn("n_continents", F.size("continents"))
        .where(F.col("n_continents") >= 2)
    )
    small = bounded_broadcast(listed.select(F.col("country").alias("__c")))
    carried = (
        dated(arrivals)
        .withColumn("country", clean_country())
        .join(small, F.col("country") == F.col("__c"), "left_semi")
        .groupBy("country")
        .agg(sum0("arrivals").alias("arrivals"))
    )
    return listed.join(carried, "country", "left").select(
        "country",
        F.col("n_continents").cast("int"),
        "continents",
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("long").alias("arrivals"),
    )


def country_codes_on_two_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes on two continents and the arrivals counted more than once."""
    t = Tables(spark, data_dir)
    return two_continent_codes(t.arrivals, t.countries)


def missing_countries(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Cleaned arrivals codes with no metadata row, with their row counts.

    The feed is first reduced to one row per code (partial counts), so the
    anti-join only sees distinct codes.
    """
    counts = (
        dated(arrivals)
        .withColumn("country", clean_country())
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = canonical_countries(countries).select(normalize_key("three_letter_country_code").alias("__c")).where(
        F.col("__c").isNotNull() & (F.col("__c") != "")
    )
    return counts.join(bounded_broadcast(known), F.col("country") == F.col("__c"), "left_anti")


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes in the feed that the country metadata does not list."""
    t = Tables(spark, data_dir)
    return missing_countries(t.arrivals, t.countries)


def missing_entry_points(arrivals: DataFrame, poe: DataFrame) -> DataFrame:
    """Entry-point names in the feed with no entry-point row, with row counts."""
    counts = (
        dated(arrivals).where(F.col("poe").isNotNull()).groupBy("poe").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = bounded_broadcast(poe.select(F.col("poe").alias("__p")))
    return counts.join(known, F.col("poe") == F.col("__p"), "left_anti")


def unmatched_entry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry-point names in the feed that the entry-point table does not know."""
    t = Tables(spark, data_dir)
    return missing_entry_points(t.arrivals, t.poe)


def quarterly_by_region(rows: DataFrame) -> DataFrame:
    """Quarterly arrivals per region (flow rules, a double-listed code counting
    in both regions) with growth against the previous calendar quarter and the
    same quarter a year earlier."""
    from portflow.functions.dates import quarter_index, quarter_start
    from portflow.operators.windows import growth_calendar

    keyed = _keyed(rows).withColumn("quarter", quarter_start("day"))
    g = keyed.groupBy("region", "quarter").agg(sum0("arrivals").alias("arrivals"))
    qi = quarter_index("quarter")
    return g.select(
        "region",
        "quarter",
        "arrivals",
        growth_calendar("arrivals", qi, 1, by=["region"]).alias("qoq_pct"),
        growth_calendar("arrivals", qi, 4, by=["region"]).alias("yoy_pct"),
    )


def quarterly_arrivals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly arrivals per region with calendar QoQ and YoY growth."""
    arrivals, poe, meta, fallback = flow_inputs(spark, data_dir)
    return quarterly_by_region(flow_rows(arrivals, poe, meta, fallback))
