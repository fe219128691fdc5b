"""Failure bursts, open visits, response sizes, kinds of pages, similar names and filled gaps, against
plain versions on the tables and on small made-up rows."""

import bisect
import collections
import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from quarry.operators import monitoring
from quarry.operators.names import similar_names
from quarry.operators.weather import weather_gap_fill
from quarry.plans import books, streams, traffic, weather
from quarry.session import fresh_path
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import reports
from tests.oracle import assert_same_rows, duck

LOGS = "ip string, ts timestamp_ntz, url string, response_code int, response_size int"


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", [(weather.weather_gap_fill, weather.WEATHER_GAP_FILL_SQL),
                                    (traffic.peak_concurrent_visits, traffic.PEAK_CONCURRENT_VISITS_SQL),
                                    (streams.stream_failure_bursts, traffic.FAILURE_BURSTS_SQL)])
def test_matches_duckdb(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(fn(spark, root), duck(root), sql)


def test_bursts_of_random_requests(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 5, 1, 22)
    rows = [(ip, start + dt.timedelta(minutes=rng.choice([0, 1, 59, 60, 61, 600, 1440, 1500, 4000]) * rng.randrange(3)), "/",
             rng.choice([404, 500, 401, 200, 304]), 1) for ip in "abcdefgh" for _ in range(60)]
    want = set()
    for ip in "abcdefgh":
        run, last = [], None
        for _, ts, _, code, _ in sorted((r for r in rows if r[0] == ip), key=lambda r: (r[1], r[3] < 400)):
            if last and ts - last > dt.timedelta(hours=24):
                run = []
            last = ts
            if code >= 400:
                run.append(ts)
                continue
            if len(run) >= 2:
                want.add((ip, run[0], len(run), ts))
            run = []
    table = spark.createDataFrame(rows + [("a", None, "/", 500, 1), ("a", start, "/", None, 1)], LOGS)
    got = monitoring.failure_bursts(monitoring.request_outcomes(table), min_failures=2)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 10


def test_late_files_and_restarts_change_no_burst(spark, sf001, tmp_path):
    table, parts = pq.read_table(f"{sf001}/web_requests.parquet"), 4
    step = -(-table.num_rows // parts)
    target, checkpoint = fresh_path(spark, "t"), fresh_path(spark, "c")
    for i in reversed(range(parts)):  # the newest requests arrive first
        pq.write_table(table.slice(i * step, step), tmp_path / f"part-{parts - i}.parquet")
        records = reports.read_stream(spark, str(tmp_path), SCHEMAS["web_requests"])
        reports.publish_each_batch(monitoring.request_outcomes(records), target, checkpoint,
                                   monitoring.failure_bursts).awaitTermination()
    assert_same_rows(reports.published(spark, target), duck(sf001), traffic.FAILURE_BURSTS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_are_near_the_exact_ranks(spark, request, which):
    root = request.getfixturevalue(which)
    sizes = collections.defaultdict(list)
    for r in read_table(spark, root, "web_requests").dropna(subset=["ts", "response_size"]).collect():
        day = r.ts.date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            sizes[period].append(r.response_size)
    first = min(day for period, day in sizes if period == "day")
    got = traffic.response_size_quantiles(spark, root).collect()
    assert {(r.period, r.start_date) for r in got} == {(p, d or first) for p, d in sizes}
    for r in got:
        exact = sorted(sizes[r.period, None if r.period == "all" else r.start_date])
        assert r.request_count == len(exact)
        for q, v in ((0.5, r.median_size), (0.95, r.p95_size)):
            assert bisect.bisect_left(exact, v) / len(exact) <= q + 0.01
            assert bisect.bisect_right(exact, v) / len(exact) >= q - 0.01


def _folded(urls, most):
    """Templates of paths, folded one part after the other over all paths at once."""
    paths = {u: u.split("?")[0].split("#")[0] for u in urls}
    found = {p: [] for p in paths.values()}
    for depth in range(max(p.count("/") for p in found) + 1):
        groups = collections.defaultdict(set)
        for p, so_far in found.items():
            if p.count("/") >= depth:
                groups[tuple(so_far)].add(p.split("/")[depth])
        for p, so_far in found.items():
            if p.count("/") >= depth:
                part = p.split("/")[depth]
                found[p] = [*so_far, "*" if len(groups[tuple(so_far)]) > most else part]
    result = collections.defaultdict(lambda: [0, 0])
    for p, template in found.items():
        result["/".join(template)][0] += 1
        result["/".join(template)][1] += sum(n for u, n in urls.items() if paths[u] == p)
    return sorted((t, *counts) for t, counts in result.items())


@pytest.mark.parametrize("most", [2, 20])
def test_templates_of_the_request_table(spark, sf001, most):
    logs = read_table(spark, sf001, "web_requests")
    urls = collections.Counter(r.url for r in logs.select("url").collect() if r.url is not None)
    assert sorted(map(tuple, monitoring.url_templates(logs, most).collect())) == _folded(urls, most)


def test_templates_fold_open_parts(spark):
    urls = ["/user/17/edit", "/user/18/edit?x=/a", "/user/19", "/user/19#top", "", "a//", "/*/b", None, "/" + "x/" * 40]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = sorted(map(tuple, monitoring.url_templates(table, 2).collect()))
    assert ("/*/*/edit", 2, 2) in got and ("/*/*", 2, 3) in got
    assert got == _folded(collections.Counter(u for u in urls if u is not None), 2)
    assert monitoring.url_templates(table.limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_against_all_pairs(spark, sf001, odd):
    rng = random.Random(3)
    short = ["".join(rng.choice("abя ") for _ in range(rng.randrange(7))) for _ in range(150)]
    long = "x" * 38
    made = spark.createDataFrame([(n,) for n in [*short, " Anna", "ANNA", None, long + "abcd" * 9, long + "bcd" * 2 + "abcd" * 7,
                                                 "é" + long + "abcd" * 9, long + "abcd" * 9 + "zz"]], "name string")
    for table in (made, read_table(spark, sf001, "authors"), read_table(spark, odd, "authors")):
        names = collections.Counter(r.name.strip().lower() for r in table.select("name").collect() if r.name is not None)
        want = [(a, b, d, names[a], names[b]) for a in names for b in names if a < b and (d := _edits(a, b)) <= 2]
        assert sorted(map(tuple, similar_names(table).collect())) == sorted(want)
    assert books.similar_author_names(spark, sf001).columns == ["name_a", "name_b", "edits", "authors_a", "authors_b"]


def test_keys_of_names_are_not_sent_to_every_task(spark, sf001, capsys):
    """Names have hundreds of keys each, too many for one process, however small their table is."""
    similar_names(read_table(spark, sf001, "authors")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_days_between_readings_lie_on_a_line(spark):
    may = lambda d: dt.date(2024, 5, d)
    rows = [("s", may(1), 9.0), ("s", may(1), 11.0), ("s", may(4), 16.0), ("s", may(3), None), ("s", may(2), float("nan")), ("t", may(9), None)]
    got = weather_gap_fill(spark.createDataFrame(rows, "station_id string, date date, temperature double"))
    assert sorted(map(tuple, got.collect())) == [("s", may(1), 10.0, False), ("s", may(2), 12.0, True),
                                                 ("s", may(3), 14.0, True), ("s", may(4), 16.0, False)]
