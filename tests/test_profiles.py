"""Quantile sketches stay inside their rank allowance; exact profiles agree with DuckDB."""

import bisect
import math
import os

import oracle
from shardlearn.plans import tables as t
from shardlearn.sources.examples import VALID_CURRENT_EXAMPLES_SQL


def _within(values, v, q):
    values = sorted(values)
    n = len(values)
    assert v in values
    le = bisect.bisect_right(values, v)
    assert (q - 0.01) * n <= le <= (q + 0.01) * n + 1


def test_feature_quartiles_within_allowance(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    got = t.approx_feature_quantiles(spark, d).collect()
    rows = oracle.duck(d).sql(f"SELECT split, features FROM ({VALID_CURRENT_EXAMPLES_SQL})").fetchall()
    by = {}
    for split, f in rows:
        for i, x in enumerate(f):
            by.setdefault((split, i + 1), []).append(x)
    assert len(got) == len(by) * 3
    for r in got:
        _within(by[(r["split"], r["dim"])], r["value_q"], r["q"])


def test_margin_quantiles_within_allowance(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    margins = {}
    for r in t.score_margin(spark, d).collect():
        margins.setdefault(r["split"], []).append(r["margin"])
    got = t.approx_margin_quantiles(spark, d).collect()
    assert len(got) == 7 * len(margins)
    for r in got:
        _within(margins[r["split"]], r["margin_q"], r["q"])


def test_feature_profile_matches_duckdb(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    got = {(r["split"], r["dim"]): r for r in t.feature_profile(spark, d).collect()}
    sql = f"""
      SELECT split, i AS dim, count(*) AS n, avg(f[i]) AS mean, stddev_samp(f[i]) AS sd, min(f[i]) AS lo, max(f[i]) AS hi
      FROM (SELECT split, features AS f FROM ({VALID_CURRENT_EXAMPLES_SQL})), range(1, 8) r(i) GROUP BY split, i"""
    want = oracle.duck(d).sql(sql).fetchall()
    assert len(want) == len(got)
    for split, dim, n, mean, sd, lo, hi in want:
        r = got[(split, dim)]
        assert r["n"] == n and r["min_value"] == lo and r["max_value"] == hi
        assert math.isclose(r["mean"], mean, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(r["stddev"], sd, rel_tol=1e-9)


def test_hot_keys_are_exact_shares(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    got = {r["group_key"]: r["est_share"] for r in t.hot_key_detection(spark, d).collect()}
    con = oracle.duck(d)
    from shardlearn.operators.profiling import HOT_KEY_DETECTION_SQL

    want = dict(con.sql(HOT_KEY_DETECTION_SQL).fetchall())
    assert got == want and None not in got
