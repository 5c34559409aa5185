"""Raking: survey weights that agree with several sets of population controls at once.

Each step scales the weights so that one set's cells add up to their controls, and steps go round
the sets until they hardly disturb each other. People who share a cell in every set always share a
factor, so the weights are first added up over such groups. There are no more groups than
combinations of control cells, however large the survey: the steps run on them alone, and one join
brings each group's factor back to its people.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
# Groups that the driver works on at most; more mean that the controls are far finer than population cells.
MOST_GROUPS = 1_000_000


class TooManyGroups(ValueError):
    """The control sets split the survey into more groups than the driver can hold."""


def rake(weights: dict[tuple, float], controls: list[dict], rounds: int = ROUNDS) -> dict[tuple, float]:
    """The factor of each group. A group's key names its cell in each control set; cells without groups are skipped."""
    factors = dict.fromkeys(weights, 1.0)
    for _ in range(rounds):
        for i, control in enumerate(controls):
            parts = defaultdict(list)
            for key, weight in weights.items():
                parts[key[i]].append(weight * factors[key])
            scale = {cell: control[cell] / math.fsum(own) for cell, own in parts.items()}
            factors = {key: factor * scale[key[i]] for key, factor in factors.items()}
    return factors


def _population_cells(controls: DataFrame, attribute: str) -> DataFrame:
    """The cells of one attribute's control set, numbered by their own order."""
    return controls.where(F.col("attribute") == attribute).select(
        F.col("value").alias(attribute), F.col("sex").alias(f"{attribute}_sex"), F.col("age_from").alias(f"{attribute}_from"),
        F.col("age_to").alias(f"{attribute}_to"), F.col("population").alias(f"{attribute}_population"))


def rake_weights(respondents: DataFrame, origins: DataFrame, states: DataFrame, controls: DataFrame,
                 rounds: int = ROUNDS) -> DataFrame:
    """person_id, fnlwgt and raked_weight of every respondent.

    The control sets are the states' populations, then those by origin, age and sex, then those by race, age and sex. Who lacks a
    positive weight or a cell in any set takes no part and gets NULL; text must match exactly. Repeated people count each time.
    """
    people = respondents.select("person_id", "fnlwgt", "state_code", "age", "sex", "race").join(
        origins.groupBy("person_id").agg(F.min("origin").alias("origin")), "person_id", "left")
    # The control tables are small and don't grow with the survey; each person fits one cell at most in each.
    placed = people.join(F.broadcast(states.select("state_code", "population_16plus")), "state_code", "left")
    for attribute in ("origin", "race"):
        cells = F.broadcast(_population_cells(controls, attribute))
        fits = ((placed[attribute] == cells[attribute]) & (placed["sex"] == cells[f"{attribute}_sex"])
                & placed["age"].between(cells[f"{attribute}_from"], cells[f"{attribute}_to"]))
        placed = placed.join(cells, fits, "left").drop(cells[attribute])
    takes_part = (F.col("fnlwgt") > 0) & F.col("population_16plus").isNotNull() & F.col("origin_from").isNotNull() & F.col("race_from").isNotNull()
    group = ["state_code", "origin", "race", "sex", "origin_from", "race_from"]
    summed = placed.where(takes_part).groupBy(*group).agg(
        F.sum("fnlwgt").alias("weight"), *[F.first(c).alias(c) for c in ("population_16plus", "origin_population", "race_population")])
    rows = summed.limit(MOST_GROUPS + 1).collect()
    if len(rows) > MOST_GROUPS:
        raise TooManyGroups(f"the control sets make more than {MOST_GROUPS} groups")
    keyed = {(r.state_code, (r.origin, r.sex, r.origin_from), (r.race, r.sex, r.race_from)): r for r in rows}
    populations = [{key[i]: r[column] for key, r in keyed.items()} for i, column in enumerate(("population_16plus", "origin_population", "race_population"))]
    factors = rake({key: float(r.weight) for key, r in keyed.items()}, populations, rounds)
    table = respondents.sparkSession.createDataFrame(
        [(*(keyed[key][c] for c in group), factor) for key, factor in factors.items()],
        "state_code string, origin string, race string, sex string, origin_from int, race_from int, factor double")
    weight = F.when(takes_part, F.col("fnlwgt") * F.col("factor"))
    return placed.join(F.broadcast(table), group, "left").select("person_id", "fnlwgt", weight.alias("raked_weight"))
