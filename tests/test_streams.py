import pyarrow.parquet as pq
import pytest

from quarry.operators import access_report, traffic
from quarry.plans import streams
from quarry.plans.access_log import ACCESS_LOG_REPORT_SQL
from quarry.plans.traffic import REQUESTS_BY_METHOD_SQL, RESPONSE_SIZE_BY_DAY_SQL
from quarry.session import fresh_path
from quarry.sources import fs
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import reports
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("fn,sql", [
    (streams.stream_requests_by_method, REQUESTS_BY_METHOD_SQL),
    (streams.stream_response_size_by_day, RESPONSE_SIZE_BY_DAY_SQL),
    (streams.stream_access_log_report, ACCESS_LOG_REPORT_SQL),
])
def test_stream_equals_batch(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql)
    # A second run finds nothing new and keeps the same published result.
    assert_same_rows(fn(spark, sf001), duck(sf001), sql)


def _split_into_files(table_file: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(table_file)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return paths


def test_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split_into_files(f"{sf001}/web_requests.parquet", str(staged), 4)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    table, checkpoint = fresh_path(spark, "t"), fresh_path(spark, "c")
    for i, path in enumerate(files):
        (incoming / f"part-{i:03d}.parquet").write_bytes(open(path, "rb").read())
        records = reports.read_stream(spark, str(incoming), SCHEMAS["web_requests"])
        q = reports.publish_each_batch(reports.response_size_by_day_stream(records), table, checkpoint)
        q.awaitTermination()
    got = reports.published(spark, table)
    want = traffic.response_size_by_day(read_table(spark, sf001, "web_requests"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_readers_keep_a_whole_version(spark, sf001, tmp_path):
    _split_into_files(f"{sf001}/web_requests.parquet", str(tmp_path), 4)
    table, checkpoint = fresh_path(spark, "t"), fresh_path(spark, "c")
    records = reports.read_stream(spark, str(tmp_path), SCHEMAS["web_requests"], files_per_batch=1)
    reports.publish_each_batch(reports.requests_by_method_stream(records), table, checkpoint).awaitTermination()
    versions = fs.list_children(spark, f"{table}/_published", dirs=False)
    assert [int(v.split("-")[0]) for v in versions] == [2, 3]
    assert fs.list_children(spark, table, dirs=True) == [*versions, "_published"]
    assert spark.read.parquet(f"{table}/{versions[0]}").count() > 0


def test_access_report_restart(spark, sf001, tmp_path):
    files = _split_into_files(f"{sf001}/access_lines.parquet", str(tmp_path), 3)
    incoming = tmp_path / "in"
    incoming.mkdir()
    table, checkpoint = fresh_path(spark, "t"), fresh_path(spark, "c")
    for i, path in enumerate(files):
        (incoming / f"p{i}.parquet").write_bytes(open(path, "rb").read())
        lines = reports.read_stream(spark, str(incoming), SCHEMAS["access_lines"])
        reports.access_log_report_stream(lines, table, checkpoint).awaitTermination()
    got = reports.published(spark, table)
    want = access_report.access_log_report(read_table(spark, sf001, "access_lines"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_method_counts_restart(spark, sf001, tmp_path):
    files = _split_into_files(f"{sf001}/web_requests.parquet", str(tmp_path), 3)
    incoming = tmp_path / "in"
    incoming.mkdir()
    table, checkpoint = fresh_path(spark, "t"), fresh_path(spark, "c")
    for i, path in enumerate(files):
        (incoming / f"p{i}.parquet").write_bytes(open(path, "rb").read())
        records = reports.read_stream(spark, str(incoming), SCHEMAS["web_requests"])
        reports.publish_each_batch(reports.requests_by_method_stream(records), table, checkpoint).awaitTermination()
        # After each restart the published counts cover exactly the files seen so far.
        seen = spark.read.schema(SCHEMAS["web_requests"]).parquet(str(incoming))
        want = traffic.requests_by_method(seen)
        got = reports.published(spark, table)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
