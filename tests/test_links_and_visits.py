"""Actor links, visits and product spellings on small made-up rows, against plain versions."""

import collections
import datetime as dt

import pytest

from quarry.operators.sales import unify_product_names
from quarry.operators.traffic import web_sessions
from quarry.plans import movies
from quarry.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_actor_separation_matches_search(spark, request, which):
    root = request.getfixturevalue(which)
    films, casts = collections.defaultdict(set), collections.defaultdict(set)
    for r in movies.movie_cast(spark, root).select("movie_id", "actor_id").collect():
        films[r.actor_id].add(r.movie_id)
        casts[r.movie_id].add(r.actor_id)
    start = min(films, key=lambda a: (-len(films[a]), a))
    want, queue = {start: 0}, collections.deque([start])
    while queue:
        actor = queue.popleft()
        for other in {o for m in films[actor] for o in casts[m]} - want.keys():
            want[other] = want[actor] + 1
            queue.append(other)
    got = movies.actor_separation(spark, root).collect()
    assert len(got) == len(films)
    assert {r.actor_id: r.degrees for r in got} == {a: want.get(a) for a in films}


def test_actor_separation_follows_chains(spark):
    from quarry.operators.movies import actor_separation

    pairs = [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 1), (9, 8), (9, 8)]
    cast = spark.createDataFrame(pairs, "movie_id bigint, actor_id bigint")
    actors = spark.createDataFrame([(i, "same") for i in range(10)], "actor_id bigint, name string")
    got = {r.actor_id: r.degrees for r in actor_separation(cast, actors).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 8: None}
    assert actor_separation(cast.limit(0), actors).collect() == []


def test_visits_end_after_the_gap(spark):
    day = dt.datetime(2024, 3, 31, 23, 50)
    at = lambda minutes, second=0: day + dt.timedelta(minutes=minutes, seconds=second)
    rows = [("a", at(0), "/b", 200, 5), ("a", at(0), "/a", 500, None), ("a", at(30), None, 404, 7),
            ("a", at(60, 1), None, None, None), ("b", at(1), "/z", 200, 1), ("b", None, "/y", 200, 1)]
    logs = spark.createDataFrame(rows, "ip string, ts timestamp_ntz, url string, response_code int, response_size int")
    got = sorted(map(tuple, web_sessions(logs).collect()))
    assert got == [("a", at(0), at(30), 3, 2, 12, "/a", None), ("a", at(60, 1), at(60, 1), 1, 0, 0, None, None),
                   ("b", at(1), at(1), 1, 0, 1, "/z", "/z")]


def test_names_are_unified_once(spark):
    names = ["Tea", " Tea ", "tea", "TEA", "tea ", "tea", None, " \t", "green  tea", "green tea"]
    sales = spark.createDataFrame([(n, 1) for n in names], "product_name string, quantity int")
    got = unify_product_names(sales)
    assert {r.product_name: r.clean_name for r in got.collect()} == {
        n: "tea" if n and n.strip().lower() == "tea" else n if n != " \t" else "" for n in names}
    again = unify_product_names(got.select(got.clean_name.alias("product_name"), "quantity"))
    assert again.filter("NOT product_name <=> clean_name").isEmpty()


def test_visits_are_grouped_once(spark, sf001, capsys):
    """Nearly every row is a group of its own, so each further grouping would hold a task's rows in memory."""
    visits = web_sessions(read_table(spark, sf001, "web_requests")).select("ip", "started_at", "ended_at")
    visits.explain()
    assert capsys.readouterr().out.count("Aggregate(") == 2  # before and after one shuffle
