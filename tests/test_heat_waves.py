import datetime as dt

import pytest

from quarry.operators.weather import heat_waves
from quarry.plans import weather
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(weather.heat_waves(spark, root), duck(root), weather.HEAT_WAVES_SQL)


def test_gaps_end_a_wave(spark):
    days = [("s", dt.date(2023, 12, 30 + i) if i < 2 else dt.date(2024, 1, i - 1), t)
            for i, t in enumerate([25.0, 30.0, 26.0, None, 27.0, 28.0])]
    got = heat_waves(spark.createDataFrame(days, "station_id string, date date, temperature double")).collect()
    assert [tuple(r) for r in got] == [("s", dt.date(2023, 12, 30), dt.date(2024, 1, 1), 3, 30.0)]
