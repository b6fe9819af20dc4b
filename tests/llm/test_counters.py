import numpy as np
from pyspark.sql import functions as F

from portflow.llm.counters import BITS, counter, hashed_counts, summed_slices


def test_totals_of_rare_and_frequent_elements_in_few_bytes(spark):
    def numbers(part):
        return np.array([int(t.as_py()) for t in part], dtype=np.uint64) << np.uint64(64 - BITS)

    times = {1: 3, 70_000: 300, 2**22 - 1: 70_000}
    texts = spark.range(70_000).select(F.explode(F.array(*[F.when(F.col("id") < n, str(e)) for e, n in times.items()])).alias("text")).where("text is not null")
    totals = hashed_counts(texts, numbers)
    assert {int(i): int(totals[i]) for i in np.flatnonzero(totals)} == times
    assert counter(np.array([2**64 - 1], dtype=np.uint64)) == len(totals) - 1
    sent = summed_slices(texts, numbers).agg(F.sum(F.length("counts"))).first()[0]
    assert sent < 1.1 * len(totals)
