import pytest

from quarry.plans import inserts
from quarry.sources import inserts as ops
from tests.oracle import assert_same_rows, duck

CASES = [
    (inserts.table_from_rows, inserts.TABLE_FROM_ROWS_SQL, False),
    (inserts.constraint_violations, inserts.CONSTRAINT_VIOLATIONS_SQL, False),
    (inserts.full_names, inserts.FULL_NAMES_SQL, False),
    (inserts.course_scores_load, inserts.COURSE_SCORES_LOAD_SQL, False),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, which, fn, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same_rows(fn(spark, root), duck(root), sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_full_names_come_in_descending_order(spark, request, which):
    root = request.getfixturevalue(which)
    want = [r[1] for r in duck(root).execute(inserts.FULL_NAMES_SQL).fetchall()]
    assert [r.full_name for r in inserts.full_names(spark, root).collect()] == want


def _rows(spark, rows):
    return spark.createDataFrame(rows, "target string, id string, name string, score string")


def test_literals(spark):
    rows = _rows(spark, [("t", " 007 ", "a", None), ("t", "12O", "b", None), ("t", "", "c", None),
                         ("t", "1.0", "d", None), ("t", "+5", "e", "-3"), ("t", "9", "f", "n/a"),
                         ("t", "99999999999999999999", "g", None), ("t", " 8\t", "h", "2147483648")])
    parsed = {r.name: r for r in ops.parse_literals(rows).collect()}
    assert parsed["a"].id == 7 and parsed["a"].outcome == "accepted"
    assert [parsed[k].reason for k in "bcdg"] == ["id"] * 4
    assert parsed["e"].id == 5 and parsed["e"].score == -3
    assert parsed["f"].reason == "score" and parsed["h"].reason == "score" and parsed["h"].id == 8


def test_full_names_drop_repeated_and_missing_ids(spark):
    rows = _rows(spark, [
        ("last_name", "1", "Иванов", None), ("first_name", "1", "Иван", None),
        ("patronymic", "1", "Иванович", None),
        ("last_name", "2", "Петров", None), ("first_name", "2", "Пётр", None),
        ("patronymic", "2", "Петрович", None), ("patronymic", " 2", "Другой", None),
        ("last_name", "3", "Сидоров", None), ("first_name", "3", None, None),
        ("patronymic", "3", "Сидорович", None),
        ("last_name", "4", "Ёлкин", None), ("first_name", "4", "Ёж", None)])
    got = [tuple(r) for r in ops.full_names(rows).collect()]
    assert got == [(3, None), (1, "Иванов Иван Иванович")]
    keyed = ops.keyed_rows(rows, ops.NAME_TARGETS).filter("outcome = 'quarantine'").collect()
    assert sorted(r.name for r in keyed) == ["Другой", "Петрович"]
    assert {r.reason for r in keyed} == {"duplicate id"}


def test_course_rules(spark):
    long_name = "x" * 41
    rows = _rows(spark, [("de_course", "1", "Анна", "90"), ("de_course", "2", long_name, "80"),
                         ("de_course", "3", None, "70"), ("de_course", "4", "Олег", None),
                         ("de_course", "5", "Ира", "n/a"), ("de_course", "6", "Ян", "1"),
                         ("de_course", "06", "Яна", "2"), ("last_name", "7", "Кто", None)])
    got = {r.name: r.reason for r in ops.course_rows(rows).collect()}
    assert got == {"Анна": None, long_name: "name too long", None: "null name", "Олег": "null score",
                   "Ира": "score", "Ян": "duplicate id", "Яна": "duplicate id"}
    counts = {r.target: r for r in ops.constraint_violations(rows).collect()}
    assert counts["de_course"].duplicate_ids == 1 and counts["de_course"].over_length == 1
    assert counts["de_course"].null_score == 1 and counts["last_name"].null_score == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_one_shuffle_full_names_match(spark, request, which):
    from quarry.sources.tables import read_table

    root = request.getfixturevalue(which)
    assert_same_rows(ops.full_names(read_table(spark, root, "insert_rows")), duck(root),
                     inserts.FULL_NAMES_SQL)
