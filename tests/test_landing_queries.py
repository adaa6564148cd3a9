import pytest

from fleetlife.plans import landing, landing_sql
from oracle import assert_same

CASES = [
    ("ingest_sensor_text", landing_sql.INGEST_SENSOR_TEXT_SQL),
    ("ingest_truth_text", landing_sql.INGEST_TRUTH_TEXT_SQL),
    ("ingest_file_report", landing_sql.INGEST_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(landing, name)(spark, folder), folder, sql, places=9)


def test_odd_lines(spark):
    from fleetlife.sources import text
    good = " ".join(["3", "7"] + ["1.5"] * 23 + ["nan"])
    rows = [("d/train_set01.txt", 1, "unit cycle " + "x " * 24),
            ("d/train_set01.txt", 2, good + "  \r"),
            ("d/train_set01.txt", 3, " \r"),
            ("d/train_set01.txt", 4, " ".join(["3", "8"] + ["1.5"] * 20)),
            ("d/train_set01.txt", 5, good.replace(" ", "  ")),
            ("d/RUL_set01.txt", 1, "12 "), ("d/RUL_set01.txt", 2, ""),
            ("d/RUL_set01.txt", 3, "x"), ("d/RUL_set01.txt", 4, "40\r")]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = text.sensor_text(lines).collect()
    assert [r.line_no for r in got] == [2, 5]
    assert got[0].s21 is None and got[0].s20 == 1.5 and got[0].dataset == "set01"
    truth = sorted((r.file_unit, r.more) for r in text.truth_text(lines).collect())
    assert truth == [(1, 12), (3, 40)]
    rep = {r.path: (r.n_lines, r.n_good, r.n_blank, r.n_bad) for r in text.file_report(lines).collect()}
    assert rep == {"d/train_set01.txt": (5, 2, 1, 2), "d/RUL_set01.txt": (4, 2, 1, 1)}
