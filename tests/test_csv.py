import datetime as dt

import pytest

from quarry.session import fresh_path
from quarry.sources.csv import read_csv, write_csv


def test_inferred_types_and_exact_text(spark):
    path = fresh_path(spark, "csv")
    # Made-up rows with quotes, commas, backslashes, line breaks and surrounding spaces.
    rows = [(1, 'a "quoted", text\\n', dt.date(2024, 1, 2), 1.5), (2, " lead\nnext ", None, None),
            (3, "", dt.date(2024, 2, 29), -0.25)]
    df = spark.createDataFrame(rows, "n int, s string, d date, x double")
    write_csv(df, path, ["n", "s", "d", "x"])
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes) == {"n": "int", "s": "string", "d": "date", "x": "double"}
    assert sorted(map(tuple, inferred.collect())) == sorted(rows)
    typed = read_csv(spark, path, "n int, s string, d date, x double")
    assert sorted(map(tuple, typed.collect())) == sorted(rows)


def test_missing_path_raises(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_csv(spark, fresh_path(spark, "nothing-here"), "a string").collect()


def test_header_order_is_checked(spark):
    path = fresh_path(spark, "csv")
    write_csv(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    with pytest.raises(Exception):
        read_csv(spark, path, "b string, a int").collect()
