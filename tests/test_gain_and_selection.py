"""Gain computations against brute force, and the laws of the model-selection jobs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from arboretum.operators import gain, metrics
from arboretum.plans import ingest_jobs, model_jobs, modeling
from arboretum.schema import NOMINAL, NUMERIC


def _entropy(labels) -> float:
    n = len(labels)
    return -sum(c / n * math.log2(c / n) for c in Counter(labels).values()) if n else 0.0


def _brute_threshold(xs, ys):
    """Best (gain, threshold) over midpoints of adjacent distinct values, ties to the smaller threshold."""
    values = sorted(set(xs))
    base = _entropy(ys)
    best = (0.0, None)
    for a, b in zip(values, values[1:]):
        t = (a + b) / 2
        left = [y for x, y in zip(xs, ys) if x <= t]
        right = [y for x, y in zip(xs, ys) if x > t]
        g = base - len(left) / len(ys) * _entropy(left) - len(right) / len(ys) * _entropy(right)
        if best[1] is None or g > best[0] + 1e-12:
            best = (g, t)
    return best


@pytest.fixture(scope="module")
def small_rows(spark):
    """Rows made up for the test: random attributes, a constant column, repeated values and ties."""
    rng = random.Random(7)
    rows = []
    for i in range(300):
        row = {"person_id": i, "dataset": "train" if i % 3 else "test"}
        for c in NUMERIC:
            row[c] = rng.choice([1, 2, 2, 3, 5, 8, 13]) if c != "capital_loss" else 0
        for c in NOMINAL:
            row[c] = rng.choice(["a", "b", "b", "c", " c"]) if c != "sex" else "only"
        row["income"] = ">50K" if (row["age"] > 3) ^ (rng.random() < 0.2) else "<=50K"
        rows.append(row)
    cols = list(rows[0])
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], cols), rows


def test_information_gain_matches_brute_force(small_rows):
    df, rows = small_rows
    got = {r.attribute: r for r in gain.information_gain_per_attribute(df).collect()}
    ys = [r["income"] for r in rows]
    for c in NUMERIC:
        g, t = _brute_threshold([r[c] for r in rows], ys)
        assert got[c].kind == "continuous"
        assert got[c].gain == pytest.approx(g, abs=1e-12)
        assert got[c].threshold == t
    for c in NOMINAL:
        groups: dict = {}
        for r in rows:
            groups.setdefault(r[c], []).append(r["income"])
        g = _entropy(ys) - sum(len(v) / len(ys) * _entropy(v) for v in groups.values())
        assert got[c].kind == "nominal" and got[c].gain == pytest.approx(g, abs=1e-12)
    assert got["capital_loss"].gain == 0 and got["capital_loss"].threshold is None
    assert got["sex"].gain == pytest.approx(0.0, abs=1e-12)


def test_best_root_split_matches_brute_force(small_rows):
    df, rows = small_rows
    best = gain.best_root_split(df).first()
    ys = [r["income"] for r in rows]
    cands = [(f, *_brute_threshold([r[f] for r in rows], ys)) for f in ("education_num", "hours_per_week")]
    f, g, t = max(cands, key=lambda c: (round(c[1], 12), -cands.index(c)))
    assert (best.feature, best.threshold) == (f, t) and best.gain == pytest.approx(g, abs=1e-12)
    assert best.n_left == sum(1 for r in rows if r[f] <= t) and best.n_left + best.n_right == len(rows)


def test_chi_square_matches_brute_force(small_rows, spark):
    from arboretum.operators.profile import chi_square_by_attribute
    df, rows = small_rows
    got = {r.attribute: r for r in chi_square_by_attribute(df).collect()}
    for c in NOMINAL:
        table = Counter((r[c], r["income"]) for r in rows)
        vals = {v for v, _ in table}
        classes = {k for _, k in table}
        n = len(rows)
        chi2 = sum((table.get((v, k), 0) - sum(table.get((v, j), 0) for j in classes)
                    * sum(table.get((u, k), 0) for u in vals) / n) ** 2
                   / (sum(table.get((v, j), 0) for j in classes) * sum(table.get((u, k), 0) for u in vals) / n)
                   for v in vals for k in classes)
        assert got[c].chi2 == pytest.approx(chi2, rel=1e-9, abs=1e-9)
        assert got[c].dof == (len(vals) - 1) * (len(classes) - 1)


def test_error_interval_laws():
    se, lo, hi = metrics.error_interval(400, 0.1)
    assert se == pytest.approx(0.015) and lo <= 0.1 <= hi
    assert metrics.error_interval(1600, 0.1)[0] < se
    assert metrics.error_interval(10, 0.0) == (0.0, 0.0, 0.0)


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return ingest_jobs.clean_rows(spark, sf0001).cache()


def test_kfold_folds_and_choice(spark, clean):
    per_fold = modeling.kfold_errors(spark, clean.where("dataset = 'train'"), (3, 5), n_folds=4)
    rows = per_fold.collect()
    assert sorted({r.fold for r in rows}) == [0, 1, 2, 3] and len(rows) == 8
    assert all(0 <= r.error <= 1 for r in rows)


def test_learning_curve_subsets_are_nested_and_grow(spark, clean):
    fit, validation = modeling.split_training(clean)
    rows = sorted(modeling.learning_curve(spark, fit, validation, fractions=(0.25, 0.5, 1.0)).collect())
    sizes = [r.n_train for r in rows]
    assert sizes == sorted(sizes) and sizes[-1] == fit.count()
    assert all(0 <= r.error <= 1 for r in rows)


def test_sweep_rows_and_grid(spark, sf0001):
    sweep = model_jobs.depth_sweep(spark, sf0001).collect()
    assert [r.max_depth for r in sorted(sweep)] == [3, 5, 7, 9]
    assert all(r.accuracy + r.error == pytest.approx(1.0) for r in sweep)
    grid = model_jobs.grid_search_depth_impurity(spark, sf0001).collect()
    entropy = {r.max_depth: r.error for r in grid if r.impurity == "entropy"}
    assert entropy == pytest.approx({r.max_depth: r.error for r in sweep})
    assert sum(r.chosen for r in grid) == 1
    best = min(grid, key=lambda r: (r.error, r.impurity != "entropy", r.max_depth))
    assert best.chosen
