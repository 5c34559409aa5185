"""Respondent history, raked weights and the ROC curve against plain versions of each."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from arboretum.operators import changes, metrics, raking
from arboretum.plans import change_jobs, model_jobs, profile_jobs
from arboretum.schema import FIELD_NAMES
from arboretum.sources.tables import read_table


def _at(history, moment: str):
    t = F.lit(moment).cast("timestamp_ntz")
    rows = history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    return rows.select(*changes.OUTPUT_COLUMNS)


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_equals_the_table_as_of_any_moment(spark, sf0001):
    history = change_jobs.respondent_history(spark, sf0001).cache()
    assert history.count() == history.select("person_id", "valid_from").distinct().count()
    for moment in ("2025-12-31", "2026-03-01 07:30:00", "2026-07-01", "2027-06-01"):
        assert _same(_at(history, moment), change_jobs.respondents_as_of(spark, sf0001, moment))


def test_raked_weights_meet_their_controls(spark, sf0001):
    people = read_table(spark, sf0001, "respondents")
    controls, states, origins = (read_table(spark, sf0001, t).toPandas() for t in ("population_controls", "survey_states", "respondent_origins"))
    found = profile_jobs.rake_survey_weights(spark, sf0001).toPandas().set_index("person_id")
    rows = people.select("person_id", "fnlwgt", "state_code", "age", "sex", "race").toPandas().merge(origins, on="person_id", how="left")

    # Person by person, as a survey handbook would do it.
    def cell(r, attribute):
        own = controls[(controls.attribute == attribute) & (controls.value == r[attribute]) & (controls.sex == r.sex)
                       & (controls.age_from <= r.age) & (controls.age_to >= r.age)]
        return own.index[0] if len(own) else None

    state_population = dict(zip(states.state_code, states.population_16plus))
    cells = {r.person_id: (r.state_code if r.state_code in state_population else None, cell(r, "origin"), cell(r, "race")) for _, r in rows.iterrows()}
    weights = {r.person_id: float(r.fnlwgt) for r in rows.itertuples() if r.fnlwgt > 0 and None not in cells[r.person_id]}
    for _ in range(6):
        for i in range(3):
            sums: dict = {}
            for p, w in weights.items():
                sums[cells[p][i]] = sums.get(cells[p][i], 0) + w
            totals = state_population if i == 0 else controls.population
            weights = {p: w * totals[cells[p][i]] / sums[cells[p][i]] for p, w in weights.items()}
    assert len(found) == people.count() and 0 < len(weights) < len(found)
    assert set(found.index[found.raked_weight.notna()]) == set(weights)
    for p, w in weights.items():
        assert found.raked_weight[p] == pytest.approx(w, rel=1e-9)


def test_too_many_groups_are_an_error(spark, sf0001, monkeypatch):
    monkeypatch.setattr(raking, "MOST_GROUPS", 3)
    with pytest.raises(raking.TooManyGroups):
        profile_jobs.rake_survey_weights(spark, sf0001)


def _brute_roc(rows):
    p, n = sum(y for _, y in rows), sum(not y for _, y in rows)
    points = [(c, sum(y for x, y in rows if x >= c), sum(not y for x, y in rows if x >= c)) for c in sorted({x for x, _ in rows}, reverse=True)]
    area, last = 0.0, (0, 0)
    for _, tp, fp in points:
        area += (fp - last[1]) * (tp + last[0]) / 2
        last = tp, fp
    return {c: (tp, fp, tp / p if p else None, fp / n if n else None, area / p / n if p and n else None) for c, tp, fp in points}


@pytest.mark.parametrize("share", [0.4, 0.0, 1.0])
def test_roc_curve_matches_brute_force(spark, share):
    rng = random.Random(9)
    rows = [(rng.choice([0.0, 1.0, 0.25, 0.2501, rng.random()]), rng.random() < share) for _ in range(400)]
    df = spark.createDataFrame([(x, ">50K" if y else "<=50K") for x, y in rows], "probability double, income string")
    found = {r.cutoff: tuple(r)[1:] for r in metrics.roc_curve(df).collect()}
    expected = _brute_roc(rows)
    assert found.keys() == expected.keys()
    for cutoff, values in expected.items():
        assert found[cutoff] == pytest.approx(values)
    assert metrics.roc_curve(df.limit(0)).count() == 0


def test_final_roc_curve_covers_the_test_rows(spark, sf0001):
    rows = model_jobs.final_roc_curve(spark, sf0001).orderBy("cutoff").collect()
    assert rows[0].tpr == rows[0].fpr == 1 and rows[0].auc > 0.5
    assert rows[0].true_positives + rows[0].false_positives == model_jobs.final_test_error(spark, sf0001).first().n_test
