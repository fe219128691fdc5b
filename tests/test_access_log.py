import datetime as dt

import pytest

from quarry.operators import access_report as ops
from quarry.plans import access_log, tables
from quarry.sources.access_log import parse_records
from tests.oracle import assert_same_rows, duck

CASES = [
    (access_log.parse_access_log, access_log.PARSE_ACCESS_LOG_SQL, False),
    (access_log.top_url, access_log.TOP_URL_SQL, True),
    (access_log.access_log_top_ips, access_log.ACCESS_LOG_TOP_IPS_SQL, True),
    (access_log.access_log_status_count, access_log.ACCESS_LOG_STATUS_COUNT_SQL, False),
    (access_log.access_log_report, access_log.ACCESS_LOG_REPORT_SQL, False),
    (access_log.access_log_records, access_log.ACCESS_LOG_RECORDS_SQL, False),
    (access_log.access_log_bytes_by_day, access_log.ACCESS_LOG_BYTES_BY_DAY_SQL, False),
    (access_log.access_log_quarantine_by_reason, access_log.ACCESS_LOG_QUARANTINE_BY_REASON_SQL, True),
    (tables.table_row_counts, tables.TABLE_ROW_COUNTS_SQL, False),
    (tables.csv_round_trip, tables.CSV_ROUND_TRIP_SQL, False),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, which, fn, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same_rows(fn(spark, root), duck(root), sql, ordered=ordered)


def _lines(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_fields_of_blank_and_short_lines(spark):
    got = ops.parse_access_log(_lines(
        spark, "192.0.2.1 - - [28/Jul/2024:12:34:56 +0000] \"GET /a.html HTTP/1.1\" 200 12",
        "", "   ", "a\tb  c d e \"G")).collect()
    assert [tuple(r) for r in got] == [("192.0.2.1", "GET", "/a.html"), ("", "", ""), ("", "", ""),
                                       ("a", "G", "")]


def test_report_on_a_small_log(spark):
    log = _lines(
        spark,
        '203.0.113.7 - - [03/Feb/2025:00:00:09 +0000] "PUT /files/a.txt HTTP/1.1" 201 17',
        '198.51.100.20 - kim [03/Feb/2025:04:10:00 +0100] "GET /files/a.txt HTTP/1.1" 200 17',
        '203.0.113.7 - - [04/Feb/2025:23:59:59 +0000] "DELETE /files/a.txt HTTP/2" 204 -',
        '203.0.113.7 - - [04/Feb/2025:23:59:59 +0000] "GET /files/ HTTP/2" 500 0')
    got = {(r.section, r.key): r.value for r in ops.access_log_report(log).collect()}
    assert got == {("total_requests", ""): 4, ("unique_ips", ""): 2, ("method", "GET"): 2, ("method", "PUT"): 1,
                   ("method", "DELETE"): 1, ("top_url", "/files/a.txt"): 3}


def test_top_url_ties_go_to_the_greatest(spark):
    log = _lines(spark, "a b c d e \"GET /a", "a b c d e \"GET /b")
    assert [tuple(r) for r in ops.top_url(log).collect()] == [("/b", 1)]


def test_strict_records_and_quarantine(spark):
    good = '10.0.0.1 - bob [31/Dec/2024:23:30:00 -0130] "GET /x?a=1 HTTP/1.1" 304 - "ref" "agent"'
    lines = _lines(
        spark, good,
        '10.0.0.256 - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',   # octet too big
        '10.0.0.1 - - [30/Feb/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',     # no such day
        '10.0.0.1 - - [01/jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',     # month case
        '10.0.0.1  - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',    # double space
        '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1\r',   # trailing CR
        '', '-- health probe ok --')
    parsed = {r.line: r for r in parse_records(lines).collect()}
    rec = parsed[good]
    assert rec.outcome == "record" and rec.bytes is None and rec.status == 304
    assert rec.ts == dt.datetime(2025, 1, 1, 1, 0, 0)
    assert rec.local_date == dt.date(2024, 12, 31)
    assert (rec.method, rec.url, rec.protocol) == ("GET", "/x?a=1", "HTTP/1.1")
    others = [r for line, r in parsed.items() if line != good]
    assert all(r.outcome == "quarantine" and r.ip is None for r in others)
    assert {r.reason for r in others} == {"format", "ip", "time"}


def test_quarantine_by_reason_adds_up(spark, sf001):
    from quarry.sources.tables import read_table

    lines = read_table(spark, sf001, "access_lines")
    by_reason = {r.reason: r.line_count for r in ops.access_log_quarantine_by_reason(lines).collect()}
    records = access_log.access_log_records(spark, sf001).count()
    assert sum(by_reason.values()) + records == lines.count()
    assert set(by_reason) <= {"format", "ip", "time", "bytes"} and by_reason["format"] > 0
