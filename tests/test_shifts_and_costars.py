"""Lasting changes in requests, and actors who keep playing together, against plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from quarry.operators.costars import frequent_costars
from quarry.operators.levels import level_shifts, level_starts
from quarry.plans import movies, traffic
from tests.oracle import assert_same_rows, duck


def _cost(counts):
    total = sum(counts)
    return -2 * total * math.log(total / len(counts)) if total else 0


def _divisions(n, shortest):
    """All ways to cut n days into parts of at least the shortest length, as lists of first days."""
    yield [0]
    for cut in range(shortest, n - shortest + 1):
        for rest in _divisions(n - cut, shortest):
            yield [0, *(cut + start for start in rest)]


def test_levels_against_all_divisions():
    rng = random.Random(2)
    for n in range(2, 14):
        series = [[rng.randrange(most) for _ in range(n)] for most in (1, 2, 5, 30, 30)]
        for counts, begins in zip(series, level_starts(np.array(series), 2, np.full(5, 3.0))):
            value = lambda starts: sum(_cost(counts[a:b]) for a, b in zip(starts, [*starts[1:], n])) + 3 * (len(starts) - 1)
            got = np.flatnonzero(begins).tolist()
            assert value(got) == pytest.approx(min(map(value, _divisions(n, 2))))
            assert all(b - a >= 2 for a, b in zip(got, [*got[1:], n]))


def _requests(spark, daily):
    """A table with the given number of requests per url and day."""
    rows = [(url, dt.datetime(2024, 1, 1) + dt.timedelta(days=day, minutes=i)) for url, counts in daily.items()
            for day, n in enumerate(counts) for i in range(n)]
    return spark.createDataFrame([*rows, (None, dt.datetime(2024, 1, 5)), ("/new", None)], "url string, ts timestamp_ntz")


def test_planted_changes_are_found_and_steady_urls_left_alone(spark):
    rng = np.random.default_rng(5)
    week = np.where(np.arange(200) % 7 < 5, 1.5, 0.4)
    daily = {"/new": [0] * 120 + list(rng.poisson(6, 80)), "/steady": rng.poisson(8, 200), "/rare": [1] + [0] * 198 + [1],
             "/office": rng.poisson(10 * week), "/moved": list(rng.poisson(12, 60)) + list(rng.poisson(5, 140)),
             "/one busy day": [0] * 90 + [40] + [0] * 109}
    found = {r.url: r for r in level_shifts(_requests(spark, daily)).collect()}
    assert set(found) == {"/new", "/moved"}
    assert found["/new"].changed_on == dt.date(2024, 4, 30) and found["/new"].daily_before == 0
    assert abs((found["/moved"].changed_on - dt.date(2024, 3, 1)).days) <= 3 and found["/moved"].daily_after < 6


def test_short_and_empty_tables_have_no_shifts(spark):
    table = _requests(spark, {"/": [3, 900]})
    assert level_shifts(table).count() == 0
    assert level_shifts(table.limit(0)).columns == ["url", "changed_on", "daily_before", "daily_after"]
    assert level_shifts(table.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shifts_of_the_request_table(spark, request, which):
    root = request.getfixturevalue(which)
    for r in traffic.traffic_level_shifts(spark, root).collect():
        assert r.url is not None and r.daily_before >= 0 and r.daily_after != r.daily_before


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_costars_match_duckdb(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(movies.frequent_costars(spark, root), duck(root), movies.FREQUENT_COSTARS_SQL)


@pytest.mark.parametrize("least", [1, 2, 4])
def test_costars_against_all_pairs(spark, least):
    rng = random.Random(least)
    casts = {film: {rng.randrange(12) for _ in range(rng.choice([1, 3, 10]))} for film in range(25)}
    rows = [(film, actor) for film, actors in casts.items() for actor in actors]
    table = spark.createDataFrame([*rows, *rows[:9], (None, 1), (None, 2), (3, None)], "movie_id bigint, actor_id bigint")
    want = [(a, b, n) for a in range(12) for b in range(a + 1, 12) if (n := sum({a, b} <= c for c in casts.values())) >= least]
    assert sorted(map(tuple, frequent_costars(table, least).collect())) == want
