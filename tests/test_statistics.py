"""Exact quantiles against brute force; approximate counts and quantiles within their stated error."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackerlake.operators import reports as R


def nearest_rank(values, q):
    s = sorted(values)
    return s[max(1, math.ceil(q * len(s))) - 1]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5_000)), min_size=1, max_size=300))
def test_exact_quantiles_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, v bigint")
    got = {r.k: (r.median, r.p90)
           for r in R.exact_quantiles(df, ["k"], "v", {"median": 0.5, "p90": 0.9}, (1000, 30)).collect()}
    for k in {k for k, _ in data}:
        vals = [v for kk, v in data if kk == k]
        assert got[k] == (nearest_rank(vals, 0.5), nearest_rank(vals, 0.9))


def test_approx_distinct_within_five_percent(spark):
    rnd = random.Random(7)
    data = [(g, rnd.randrange(0, n)) for g, n in (("x", 50), ("y", 5_000), ("z", 40_000)) for _ in range(n)]
    df = spark.createDataFrame(data, "g string, v bigint")
    approx = {r.g: r.a for r in df.groupBy("g").agg(F.approx_count_distinct("v", 0.01).alias("a")).collect()}
    exact = {r.g: r.e for r in df.groupBy("g").agg(F.count_distinct("v").alias("e")).collect()}
    for g in exact:
        assert abs(approx[g] - exact[g]) <= 0.05 * exact[g]


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(3)
    vals = [rnd.expovariate(1 / 50.0) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in vals], "hours double")
    q = df.agg(F.percentile_approx("hours", [0.5, 0.9, 0.99], 10_000).alias("q")).collect()[0].q
    s = sorted(vals)
    n = len(s)
    for got, p in zip(q, (0.5, 0.9, 0.99)):
        lo = s[max(1, math.ceil((p - 0.01) * n)) - 1]
        hi = s[min(n, math.ceil((p + 0.01) * n)) - 1]
        assert lo <= got <= hi
