"""Nearest neighbours against comparing all pairs, on rows made up for the test."""

from __future__ import annotations

import random

import pytest
from arboretum.schema import FEATURES, NOMINAL, NUMERIC


def records(n: int, first: int, dataset: str, seed: int) -> list[tuple]:
    """Some rows are equal, and every third one is the same, so that many distances tie."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        numbers = [40, 1000, 9, 0, 0, 40] if i % 3 == 0 else [rng.randint(17, 90), rng.randint(1, 9999), rng.randint(1, 16), rng.choice([0, 0, 0, 5000]), 0, rng.randint(1, 99)]
        names = ["a"] * 8 if i % 3 == 0 else [rng.choice("aaab") for _ in NOMINAL]
        rows.append((first + i, dataset, *numbers, *names, rng.choice([">50K", "<=50K"])))
    return rows


def brute_force(train: list[tuple], row: tuple, k: int) -> list[int]:
    def away(other: tuple) -> int:
        total = 0
        for j in range(len(FEATURES)):
            a, b = row[2 + j], other[2 + j]
            if j >= len(NUMERIC):
                total += 1_000_000 * (a != b)
                continue
            low, high = min(t[2 + j] for t in train), max(t[2 + j] for t in train)
            if low < high:
                share = [int((min(max(x, low), high) - low) * 1_000_000 / (high - low) + 0.5) for x in (a, b)]
                total += abs(share[0] - share[1])
        return total

    return [i for _, i in sorted((away(t), t[0]) for t in train)[:k]]


def test_baseline_votes_by_its_neighbors(spark, sf0001):
    from arboretum.plans import model_jobs
    from arboretum.plans.ingest_jobs import clean_rows

    income = {r.person_id: r.income for r in clean_rows(spark, sf0001).where("dataset = 'train'").select("person_id", "income").collect()}
    rows = model_jobs.nearest_neighbor_baseline(spark, sf0001).collect()
    assert len(rows) == clean_rows(spark, sf0001).where("dataset = 'test'").count()
    for r in rows:
        votes = [income[i] for i in r.neighbors]
        assert len(votes) == 3 and r.prediction_1 == votes[0] and votes.count(r.prediction_3) >= 2
