import random

from pyspark.sql import functions as F

from portflow.llm.components import connected_components
from portflow.llm.joins import join_totals, sent_if_small


def _brute(links):
    least = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_equal_brute_force_with_and_without_busy_nodes(spark):
    rnd = random.Random(3)
    links = [(rnd.randrange(150), rnd.randrange(150)) for _ in range(80)]
    links += [(500, i) for i in range(200, 260)] + [(600, i) for i in range(601, 660)] + [(7, 7), (900, 901), (901, 900)]
    table = spark.createDataFrame(links, "one long, two long")
    for busy in (5, 100_000):
        rows = connected_components(table, busy).collect()
        assert len(rows) == len({r.node for r in rows})
        assert {r.node: r.component for r in rows} == _brute(links)
    assert connected_components(table.limit(0)).collect() == []


def test_totals_reach_every_row(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100).alias("key"), "id")
    totals = rows.groupBy("key").agg(F.count("*").alias("n_rows"), F.max("id").alias("last"))
    want = sorted(rows.join(totals.drop("n_rows"), "key").collect())
    assert sorted(join_totals(rows, totals, "key", 50).collect()) == want
    assert len(want) == 1000


def test_only_few_bytes_are_sent(spark):
    long = spark.range(10).select("id", F.array_repeat(F.lit(1), 1000).alias("many"), F.lit(None).cast("string").alias("none"))
    broadcast = lambda rows, most: "ResolvedHint" in rows._jdf.queryExecution().analyzed().toString() if (rows := sent_if_small(rows, most)) else None
    assert broadcast(long, 100_000) and not broadcast(long, 50_000)
    assert broadcast(long.limit(0), 0)


def test_totals_without_busy_keys_take_one_join(spark):
    rows = spark.range(100).select((F.col("id") % 10).alias("key"), "id")
    totals = rows.groupBy("key").agg(F.count("*").alias("n_rows")).checkpoint()
    joins = lambda most: join_totals(rows, totals, "key", most)._jdf.queryExecution().analyzed().toString().count("Join ")
    assert joins(10) == 1 and joins(9) > 1
