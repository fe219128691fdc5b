"""Released tables and demand forecasts: the promises they make, on the tables and on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.forecast import PERIOD, demand_forecast, forecast_errors
from quarry.operators.release import k_anonymous
from quarry.operators.sales import unify_product_names
from quarry.operators.users import sorted_users
from quarry.plans import sales, snapshots
from quarry.sources.tables import read_table

TRAITS = ["city", "age", "registered"]


def _low(value):
    """Orders values with null before all others."""
    return (value is not None, value.encode() if isinstance(value, str) else value)


def _check_release(people, released, k):
    """``people`` and ``released`` as lists of rows; salaries tell who is who."""
    groups, who = {}, {p["salary"]: p for p in people}
    for r in released:
        groups.setdefault(tuple((r[f"{t}_from"], r[f"{t}_to"]) for t in TRAITS), []).append(who[r["salary"]])
    assert sorted(r["salary"] for r in released) == sorted(who)
    for box, members in groups.items():
        assert len(members) >= k
        for (low, high), trait in zip(box, TRAITS):
            values = sorted((_low(m[trait]) for m in members))
            assert (values[0], values[-1]) == (_low(low), _low(high))
            assert not any(values[i - 1] != values[i] for i in range(k, len(values) - k + 1))
    boxes = list(groups)
    for i, one in enumerate(boxes):
        for other in boxes[:i]:
            assert any(_low(a[1]) < _low(b[0]) or _low(b[1]) < _low(a[0]) for a, b in zip(one, other))


@pytest.mark.parametrize("task_rows", [100_000, 150])
def test_groups_are_large_apart_and_fine(spark, task_rows):
    rng = random.Random(11)
    pick = lambda values: rng.choice(values)
    people = [{"city": pick(["Омск", "Тула", "Ярославль", "é", "z", None]), "age": pick([None, *range(18, 60)]),
               "registered": pick([None, *(dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(90))]), "salary": i} for i in range(1_500)]
    people += [{"city": "Тула", "age": 30, "registered": None, "salary": i} for i in range(1_500, 2_000)]
    table = spark.createDataFrame([tuple(p.values()) + ("x",) for p in people], "city string, age int, registered date, salary int, name string")
    got = k_anonymous(table, TRAITS, ["salary"], 7, task_rows)
    assert got.columns == [f"{t}_{e}" for t in TRAITS for e in ("from", "to")] + ["salary"]
    _check_release(people, [r.asDict() for r in got.collect()], 7)


def test_few_people_release_nothing(spark):
    table = spark.createDataFrame([("a", 1, None, 5)] * 9, "city string, age int, registered date, salary int")
    assert k_anonymous(table, TRAITS, ["salary"]).count() == 0 == k_anonymous(table.limit(0), TRAITS, ["salary"]).count()
    assert k_anonymous(table.union(table.limit(1)), TRAITS, ["salary"]).count() == 10


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_stored_user_is_released(spark, request, which):
    root = request.getfixturevalue(which)
    accepted = sorted_users(read_table(spark, root, "user_rows").filter("file_name NOT LIKE '%safe%'")).filter("outcome = 'accepted'")
    released = snapshots.k_anonymous_users(spark, root)
    assert snapshots.same_multiset(released.select("salary"), accepted.select("user.salary"))
    assert released.groupBy(*released.columns[:-1]).count().filter("count < 10").isEmpty()


def test_forecast_beats_repeating_a_period(spark, sf001, odd):
    for root in (sf001, odd):
        forecasts = demand_forecast(unify_product_names(read_table(spark, root, "product_sales")), "clean_name")
        errors = {r.forecast: r.mean_squared_error for r in forecast_errors(forecasts).collect()}
        assert errors["tested"] <= 0.8 * errors["repeated"]
        assert forecasts.filter("tested_quantity < 0 OR next_quantity < 0 OR tested_quantity IS NULL OR next_quantity IS NULL").isEmpty()
    assert sales.product_demand_forecast(spark, sf001).columns == ["clean_name", "actual_quantity", "tested_quantity", "next_quantity"]


def test_tests_know_nothing_of_the_tested_period(spark, sf001):
    table = unify_product_names(read_table(spark, sf001, "product_sales"))
    start = table.agg(F.date_sub(F.max("date"), PERIOD - 1)).first()[0]
    changed = table.withColumn("quantity", F.when(F.col("date") >= start, F.col("quantity") * 50 + 3).otherwise(F.col("quantity")))
    tested = [{r.clean_name: r.tested_quantity for r in demand_forecast(t, "clean_name").collect()} for t in (table, changed)]
    assert tested[0] == tested[1]


def test_forecasts_of_short_histories(spark):
    day = lambda d: dt.date(2024, 3, 1) + dt.timedelta(days=d)
    rows = [("steady", 2, day(d)) for d in range(42)] + [("new", 7, day(41)), ("returned", -3, day(1)), (None, 1, day(1)), ("x", None, day(1)), ("x", 1, None)]
    table = spark.createDataFrame(rows, "product string, quantity int, date date")
    got = {r["product"]: tuple(r)[1:] for r in demand_forecast(table, "product").collect()}
    assert got["steady"] == pytest.approx((56, 56, 28, 56)) and got["returned"] == (0, 0, -3, 0)
    assert got["new"][:3] == (7, 0, 0) and got["new"][3] > 0 and set(got) == {"steady", "new", "returned"}
    assert demand_forecast(table.limit(0), "product").count() == 0
