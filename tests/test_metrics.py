"""Metric, survival and risk operators on worked examples and brute-force checks."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecurve.plans import metrics, risk
from carecurve.plans.survival import kaplan_meier

TIMES = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0]
EVENTS = [1, 1, 0, 1, 0, 1]


def test_kaplan_meier_golden(spark):
    df = spark.createDataFrame([("a", t, e) for t, e in zip(TIMES, EVENTS)], "g string, time double, event int")
    got = {r.t: r.survival for r in kaplan_meier(df, ["g"], n_slices=3).collect()}
    assert got[1.0] == pytest.approx(5 / 6)
    assert got[2.0] == pytest.approx(2 / 3)
    assert got[3.0] == pytest.approx(4 / 9)
    assert got[5.0] == 0.0


def test_concordance_golden(spark):
    risks = [0.9, 0.5, 0.7, 0.5, 0.2, 0.6]
    rows = [("a", t, e, r) for t, e, r in zip(TIMES, EVENTS, risks)]
    df = spark.createDataFrame(rows, "g string, time double, event int, risk double")
    r = metrics.concordance(df, ["g"], min_rows=1).first()
    assert (r.pairs, r.concordant, r.tied) == (11, 7, 1)
    assert r.c_index == pytest.approx(0.681818, abs=1e-6)


def _brute_concordance(t, e, r):
    pairs = conc = tied = 0
    for i, j in itertools.permutations(range(len(t)), 2):
        if e[i] == 1 and (t[i] < t[j] or (t[i] == t[j] and e[j] == 0)):
            pairs += 1
            conc += r[i] > r[j]
            tied += r[i] == r[j]
    return pairs, conc, tied


def test_concordance_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(3):
        for _ in range(40):
            rows.append((f"g{g}", float(rnd.randint(1, 8)), rnd.randint(0, 1), float(rnd.randint(0, 5))))
    df = spark.createDataFrame(rows, "g string, time double, event int, risk double")
    got = {r.g: r for r in metrics.concordance(df, ["g"]).collect()}
    for g in ("g0", "g1", "g2"):
        sub = [x for x in rows if x[0] == g]
        p, c, t = _brute_concordance([x[1] for x in sub], [x[2] for x in sub], [x[3] for x in sub])
        assert (got[g].pairs, got[g].concordant, got[g].tied) == (p, c, t)


def test_concordance_spreads_rows_over_the_key_bits_once(spark):
    """That step makes a row per bit, so its stored result must serve all sums."""
    df = spark.createDataFrame([("a", 1.0, 1, 0.5), ("a", 2.0, 0, 0.1)], "g string, time double, event int, risk double")
    found = metrics.concordance(df, ["g"], min_rows=1)
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first().pairs == 1


def test_concordance_counts_rows_after_the_last_event_once(spark, monkeypatch):
    sizes = []

    def counted(df, *args, **more):
        sizes.append(df.count())
        return running_sums(df, *args, **more)

    running_sums = metrics.running_sums
    monkeypatch.setattr(metrics, "running_sums", counted)
    rows = [("a", float(t), 1, t / 7) for t in range(1, 4)] + [("a", 30.0 + n % 2, 0, n / 100) for n in range(100)]
    found = metrics.concordance(spark.createDataFrame(rows, "g string, time double, event int, risk double"), ["g"]).first()
    pairs, concordant, tied = _brute_concordance(*zip(*[r[1:] for r in rows]))
    assert (found.pairs, found.concordant, found.tied) == (pairs, concordant, tied)
    assert max(sizes) < 120


BIN_LABELS = [0, 0, 1, 1]
BIN_SCORES = [0.1, 0.4, 0.35, 0.8]


@pytest.fixture()
def binary(spark):
    return spark.createDataFrame([("s", y, p) for y, p in zip(BIN_LABELS, BIN_SCORES)],
                                 "split string, label int, p double")


def test_binary_metric_goldens(binary):
    assert metrics.roc_auc(binary, ["split"], min_rows=1).first().auc == pytest.approx(0.75)
    assert metrics.average_precision(binary, ["split"], min_rows=1).first().average_precision == pytest.approx(
        0.833333, abs=1e-6)
    assert metrics.brier(binary, ["split"], min_rows=1).first().brier == pytest.approx(0.158125)


def test_small_groups_give_null(binary):
    assert metrics.roc_auc(binary, ["split"]).first().auc is None
    assert metrics.brier(binary, ["split"]).first().brier is None


def test_roc_curve_points(binary):
    pts = sorted(metrics.roc_curve(binary, ["split"]).collect(),
                 key=lambda r: -1 if r.threshold is None else -r.threshold)
    assert pts[0].threshold is None and (pts[0].tp, pts[0].fp) == (0, 0)
    assert [(r.tpr, r.fpr) for r in pts[1:]] == [(0.5, 0.0), (0.5, 0.5), (1.0, 0.5), (1.0, 1.0)]


def test_auc_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("s", rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "split string, label int, p double")
    pos = [p for _, y, p in rows if y == 1]
    neg = [p for _, y, p in rows if y == 0]
    expect = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df, ["split"]).first().auc == pytest.approx(expect)


def test_histogram_puts_maximum_in_last_bin(binary):
    h = {(r.label, r.bin): r["count"] for r in metrics.score_histogram(binary, [], "label", "p").collect()}
    assert len(h) == 60
    assert h[(1, 30)] == 1 and h[(1, 1)] == 1 and h[(0, 30)] == 1


def test_risk_output_goldens(spark):
    curves = spark.createDataFrame([("readmission", 1, [(1.0, 0.9), (2.0, 0.72), (3.0, 0.36)])],
                                   "task string, hadm_id long, curve array<struct<t:double,s_t:double>>")
    h = [r.h_t for r in risk.hazard_curve(curves).orderBy("t").collect()]
    assert h == pytest.approx([0.1, 0.2, 0.5])
    assert risk.rmst(curves).first().rmst == pytest.approx(1.98)
    r = risk.horizon_risk(curves).first()
    assert r.risk == pytest.approx(0.64) and r.risk_level == "high"


def test_balanced_logistic_matches_exact_newton(spark):
    from carecurve.plans.logistic import fit_balanced_logistic

    rng = np.random.default_rng(1)
    n = 200
    X = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-(X @ [1.0, -0.5, 0.2] - 1.5)))).astype(int)
    df = spark.createDataFrame([(int(a), [float(v) for v in x]) for a, x in zip(y, X)],
                               "event int, features array<double>")
    fit = fit_balanced_logistic(df, {f: (0.0, 1.0) for f in "abc"}, list("abc"))
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    Z = np.c_[np.ones(n), X]
    b = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-Z @ b))
        g = Z.T @ (w * (p - y)) + np.r_[0, b[1:]]
        H = (Z * (w * p * (1 - p))[:, None]).T @ Z + np.diag([0, 1, 1, 1.0])
        b -= np.linalg.solve(H, g)
    assert fit.intercept == pytest.approx(b[0], abs=1e-8)
    assert np.allclose(fit.coefficients, b[1:], atol=1e-8)


def test_lookup_join_salted_path_matches_broadcast(spark):
    from carecurve.plans.joins import lookup_join

    large = spark.range(0, 500).select((F.col("id") % 3).cast("string").alias("k"), F.col("id"))
    lookup = spark.createDataFrame([("0", "a"), ("0", "b"), ("1", "c"), ("2", "d")], "k string, level string")
    small = sorted(tuple(r) for r in lookup_join(large, lookup, ["k"]).collect())
    salted = sorted(tuple(r) for r in lookup_join(large, lookup, ["k"], max_broadcast_rows=1, buckets=5).collect())
    assert small == salted and len(small) == 167 * 2 + 167 + 166
