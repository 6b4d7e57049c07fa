import numpy as np

from pregao.operators.quantiles import box_stats, exact_quantiles
from pregao.operators.ranking import group_key, positions_within, ranks_by_range


def test_exact_quantiles_match_numpy_with_skewed_and_null_groups(spark):
    rng = np.random.default_rng(7)
    rows = [("hot" if i % 3 else None, float(rng.integers(0, 40))) for i in range(3000)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p01": 0.01, "q1": 0.25, "med": 0.5, "p99": 0.99}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("hot", None, "one", "two"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        expect = np.quantile(vals, list(probs.values()))
        assert got[g].n == len(vals)
        assert np.allclose([getattr(got[g], k) for k in probs], expect)
    assert "nulls" not in got


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 100.0, -50.0]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    r = box_stats(df, ["g"], "v").collect()[0]
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (r.q1, r.mediana, r.q3) == (q1, med, q3)
    assert r.whisker_baixo == min(v for v in vals if v >= lo)
    assert r.whisker_alto == max(v for v in vals if v <= hi)
    assert (r.outliers_baixo, r.outliers_alto) == (sum(v < lo for v in vals), sum(v > hi for v in vals))


def test_positions_are_a_permutation_per_group(spark):
    rows = [(i % 4 if i % 5 else None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k int").withColumn("_g", group_key(["g"]))
    ranked, sizes = positions_within(df, ["k"], partitions=7)
    out = ranked.select("g", "k", "_pos").collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append((r.k, r._pos))
    assert len(out) == 500
    for g, pairs in by.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(len(pairs)))


def test_ranks_by_range_equal_sorting_each_group(spark):
    rows = [("big", f"{k * 7919 % 3001:05d}", k) for k in range(3000)] + [(None, "b", 2), (None, "b", 1), (None, "a", 9), ("one", "", 0)]
    df = spark.createDataFrame(rows, "grp string, k string, t int").repartition(5).select(group_key(["grp"]).alias("_g"), "k", "t")
    found = {(r._g.grp, r.k, r.t): r._rank for r in ranks_by_range(df, "k", ["t"], partitions=6).collect()}
    expected = {}
    for group in {g for g, *_ in rows}:
        expected |= {r: n for n, r in enumerate(sorted((r for r in rows if r[0] == group), key=lambda r: r[1:]), 1)}
    assert found == expected
    assert ranks_by_range(df.limit(0), "k").count() == 0


def test_quantiles_of_large_groups_read_few_values(spark):
    # more values than the approximate percentiles keep exactly, half of them equal, in one of two groups
    values = np.concatenate([np.full(30_000, 7.25), np.random.default_rng(3).lognormal(3, 2, 30_000)])
    df = spark.createDataFrame([("big", float(v)) for v in values] + [("small", 1.0)], "g string, v double").repartition(6)
    probs = {"lowest": 0.0, "p01": 0.01, "med": 0.5, "p999": 0.999, "highest": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert got["big"].n == len(values) and got["small"].med == 1.0
    assert np.allclose([got["big"][q] for q in probs], np.quantile(values, list(probs.values())), rtol=1e-12)
    assert exact_quantiles(df.limit(0), ["g"], "v", probs).count() == 0
