"""Known entry points that an unknown name may stand for.

Two names a few edits apart become equal after deleting as many characters from each,
at most. Every name is therefore listed under all it can become, and names meet where
these are equal: a join on keys instead of a comparison of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.functions.text import WHITESPACE, strip_outer
from portflow.operators.joins import bounded_broadcast
from portflow.plans.feed import sum0
from portflow.sources.tables import Tables


def compared_name(col: str) -> Column:
    """A name without outer white space, with single spaces inside, in lower case."""
    return F.lower(F.regexp_replace(strip_outer(col), f"[{WHITESPACE}]+", " "))


def shortened(names: DataFrame, name: str, deletions: int) -> DataFrame:
    """``names`` once for each text that deleting up to ``deletions`` characters of
    ``name`` can give, as its hash in ``short``."""
    out = names.withColumn("texts", F.array(name))
    without = lambda text: F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    for _ in range(deletions):
        fewer = F.flatten(F.transform("texts", lambda text: F.when(F.length(text) > 0, without(text)).otherwise(F.array(text))))
        out = out.withColumn("texts", F.array_distinct(F.concat("texts", fewer)))
    return out.withColumn("short", F.explode(F.transform("texts", lambda text: F.xxhash64(text)))).drop("texts")


def suggested_names(arrivals: DataFrame, poe: DataFrame, max_edits: int = 2) -> DataFrame:
    """A row per delivered name that is no entry point's and known name within
    ``max_edits`` insertions, deletions and replacements of it; one without a suggestion
    if there is none. ``visitors`` is what all rows with the delivered name carry."""
    known = poe.select(F.col("poe").alias("suggestion"), compared_name("poe").alias("known"))
    exact = bounded_broadcast(poe.select(F.col("poe").alias("p")))
    unknown = arrivals.where("poe is not null").groupBy("poe").agg(sum0("arrivals").alias("visitors"))
    unknown = unknown.join(exact, F.col("poe") == F.col("p"), "left_anti").withColumn("name", compared_name("poe")).checkpoint()
    lengths = known.agg(F.min(F.length("known")).alias("least"), F.max(F.length("known")).alias("most"))
    # A name much longer than all known ones is near none of them.
    possible = unknown.select("name").distinct().join(
        F.broadcast(lengths), F.length("name").between(F.col("least") - max_edits, F.col("most") + max_edits)).select("name")
    met = shortened(possible, "name", max_edits).join(shortened(known.select("known").distinct(), "known", max_edits), "short").select("name", "known").distinct()
    near = met.withColumn("edits", F.levenshtein("name", "known")).where(F.col("edits") <= max_edits)
    suggested = near.join(known, "known").select("name", "suggestion", "edits")
    return unknown.join(suggested, "name", "left").select(F.col("poe").alias("delivered_poe"), "suggestion", "edits", "visitors")


def entry_point_name_suggestions(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """What unknown entry-point names may stand for, with the visitors at stake."""
    t = Tables(spark, data_dir)
    return suggested_names(t.arrivals, t.poe, max_edits)
