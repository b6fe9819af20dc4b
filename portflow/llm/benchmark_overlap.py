"""Finds passages of benchmark items in documents.

Each item is cut into windows of consecutive words. A window can occur in a
document only if all its three-word shingles do, so it is looked up by the one
that the documents hold least often; where that shingle stands, the rest of the
window must follow at the same distances. Only column expressions and joins are
used: Spark broadcasts the item side of a join as long as it is small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHINGLE = 3
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII digits, ASCII letters and all characters beyond ASCII, with
    A-Z lower-cased. Null for a null text."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _runs(found: Column, size: int) -> Column:
    """Hash of every `size` consecutive words."""
    last = F.size(found) - size
    run = lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(size)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run)).otherwise(F.array().cast("array<bigint>"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, n_words, n_hit, n_items, items_sha256, contaminated) for every row of `docs`.

    A window is `window` consecutive words of an item; an item of fewer words is
    one window, an item without words has none. `n_hit` counts the words of the
    document that lie in an occurrence of any window, `n_items` the item ids with
    one, `items_sha256` hashes these ids, sorted as text and joined by commas.
    Null, empty and wordless texts have no words and no hits. Repeated documents
    each get their row; repeated items count once; windows of items without an id
    count as hits but not as items. Other columns are ignored.
    """
    given = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    parts = (
        items.select(F.col(item_id_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("found"))
        .where("size(found) > 0")
        .select("item", F.explode(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("found") - window, F.lit(0))),
            lambda i: F.slice("found", i + 1, window))).alias("part"))
        .select("item", F.concat_ws(" ", "part").alias("window"), "part").distinct().checkpoint()
    )
    sizes = sorted(r[0] for r in parts.select(F.least(F.size("part"), F.lit(_SHINGLE))).distinct().collect())
    hits = given.select("id", "version", F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("window")).limit(0)
    for size in sizes:
        sized = parts.where(F.least(F.size("part"), F.lit(_SHINGLE)) == size)
        places = (
            sized.select("window", F.size("part").alias("length"), "part").distinct()
            .select("window", "length", F.posexplode(_runs(F.col("part"), size)).alias("offset", "run"))
        )
        hits = hits.unionByName(_occurrences(given, places, size))
    hits = hits.join(parts.select("window", F.size("part").alias("length")).distinct(), "window").checkpoint()
    covered = (
        hits.select("id", "version", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at"))
        .distinct().groupBy("id", "version").agg(F.count("*").alias("n_hit"))
    )
    named = (
        hits.select("id", "version", "window").distinct().join(parts.select("window", "item"), "window")
        .groupBy("id", "version").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    counted = given.select("id", "version", F.coalesce(F.size(words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    same = F.col("id").eqNullSafe(F.col("i")) & (F.col("version") == F.col("v"))
    for other in (covered, named):
        counted = counted.join(other.withColumnsRenamed({"id": "i", "version": "v"}), same, "left").drop("i", "v")
    return counted.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def _occurrences(given: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """(id, version, at, window): where windows occur, `at` in words from 0."""
    found = given.where("text is not null").select("id", "version", words(F.col("text")).alias("found"))
    runs = found.select("id", "version", F.posexplode(_runs(F.col("found"), size)).alias("place", "run"))
    known = runs.join(places.select("run").distinct(), "run").checkpoint()
    counts = known.groupBy("run").agg(F.count("*").alias("times"))
    wanted = places.groupBy("window").agg(F.count("*").alias("runs"))
    rarest = (
        places.join(counts, "run").groupBy("window")
        .agg(F.min(F.struct("times", "run", "offset")).alias("rarest"), F.count("*").alias("present"))
        .join(wanted, "window").where("present = runs")
        .select("window", "runs", "rarest.run", "rarest.offset")
    )
    possible = known.join(rarest, "run").select("id", "version", "window", "runs", (F.col("place") - F.col("offset")).alias("at")).where("at >= 0")
    steps = possible.join(places.select("window", "offset", "run"), "window").withColumn("place", F.col("at") + F.col("offset"))
    there = known.select(F.col("id").alias("i"), F.col("version").alias("v"), F.col("place").alias("p"), F.col("run").alias("r")).distinct()
    return (
        steps.join(there, F.col("id").eqNullSafe(F.col("i")) & (F.col("version") == F.col("v")) & (F.col("place") == F.col("p")) & (F.col("run") == F.col("r")))
        .groupBy("id", "version", "window", "at").agg(F.count_distinct("offset").alias("met"), F.first("runs").alias("runs"))
        .where("met = runs").select("id", "version", "at", "window")
    )
