import pytest
from pyspark.sql import functions as F

from fleetlife.operators import spikes, windows
from fleetlife.plans import sensors, sensors_sql
from fleetlife.schema import SENSORS
from oracle import assert_same

CASES = [
    ("clean_readings", sensors_sql.CLEAN_READINGS_SQL),
    ("rul_run_to_failure", sensors_sql.RUL_RUN_TO_FAILURE_SQL),
    ("rul_censored", sensors_sql.RUL_CENSORED_SQL),
    ("label_horizon", sensors_sql.LABEL_HORIZON_SQL),
    ("failure_cycle_per_unit", sensors_sql.FAILURE_CYCLE_PER_UNIT_SQL),
    ("minmax_fit", sensors_sql.MINMAX_FIT_SQL),
    ("minmax_apply", sensors_sql.MINMAX_APPLY_SQL),
    ("constant_columns", sensors_sql.CONSTANT_COLUMNS_SQL),
    ("rolling_features", sensors_sql.ROLLING_FEATURES_SQL),
    ("prepare_training_features", sensors_sql.PREPARE_TRAINING_FEATURES_SQL),
    ("prepare_test_latest_state", sensors_sql.PREPARE_TEST_LATEST_STATE_SQL),
    ("split_tail_rows", sensors_sql.SPLIT_TAIL_ROWS_SQL),
    ("trim_warmup", sensors_sql.TRIM_WARMUP_SQL),
    ("unit_last_cycle", sensors_sql.UNIT_LAST_CYCLE_SQL),
    ("unit_row_counts", sensors_sql.UNIT_ROW_COUNTS_SQL),
    ("distinct_units", sensors_sql.DISTINCT_UNITS_SQL),
    ("unit_last_label", sensors_sql.UNIT_LAST_LABEL_SQL),
    ("filter_min_history", sensors_sql.FILTER_MIN_HISTORY_SQL),
    ("latest_reading_per_unit", sensors_sql.LATEST_READING_PER_UNIT_SQL),
    ("latest_n_readings", sensors_sql.LATEST_N_READINGS_SQL),
    ("label_distribution", sensors_sql.LABEL_DISTRIBUTION_SQL),
    ("describe_columns", sensors_sql.DESCRIBE_COLUMNS_SQL),
    ("table_shape", sensors_sql.TABLE_SHAPE_SQL),
    ("clean_readings_report", sensors_sql.CLEANING_REPORT_SQL),
    ("screen_sensor_spikes", sensors_sql.SCREEN_SENSOR_SPIKES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(sensors, name)(spark, folder), folder, sql)


def test_medians_of_all_sensors_take_one_row_for_each_reading(spark, sf_tiny, monkeypatch):
    given, keep = [], spikes.exact_percentiles
    monkeypatch.setattr(spikes, "exact_percentiles", lambda rows, *a, **k: given.append(rows.count()) or keep(rows, *a, **k))
    clean = sensors.clean_readings(spark, sf_tiny)
    assert spikes.typical_values(clean).count() > 0
    assert given == [clean.dropna(subset=["setting1", "setting2", "setting3"]).count()]


def test_readings_without_spikes(spark, sf_tiny, tmp_path):
    found = sensors.screen_sensor_spikes(spark, sf_tiny, out_dir=str(tmp_path))
    before, after = sensors.clean_readings(spark, sf_tiny), spark.read.parquet(str(tmp_path / "screened"))
    assert after.columns == before.columns and after.count() == before.count()
    changed = before.join(after.withColumnsRenamed({s: f"new_{s}" for s in SENSORS}), ["unit_id", "cycle"]).select(
        "unit_id", "cycle", F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value"), F.col(f"new_{s}").alias("new")) for s in SENSORS])))
    changed = changed.where("not value <=> new")
    assert changed.where("new is not null").count() == 0
    assert sorted(map(tuple, changed.drop("new").collect())) == sorted(map(tuple, found.select("unit_id", "cycle", "sensor", "value").collect()))


def test_approximate_quartiles_and_preview(spark, sf_tiny):
    exact = {(r.dataset, r.column): r for r in sensors.describe_columns(spark, sf_tiny).collect()}
    for r in sensors.describe_columns_approx(spark, sf_tiny).collect():
        e = exact[r.dataset, r.column]
        assert (r["count"], r.min, r.max) == (e["count"], e.min, e.max)
        assert r["count"] == 0 or e.min <= r.q25 <= r.q50 <= r.q75 <= e.max
    first = [(r.unit_id, r.cycle) for r in sensors.preview_features(spark, sf_tiny).collect()]
    assert first == sorted(first) and len(first) <= 5


def test_tail_is_marked_without_moving_wide_rows(spark):
    rows = spark.range(1000).selectExpr("if(id % 7 = 0, 'a', 'b') as dataset", "id % 13 as unit_id", "id as cycle").union(
        spark.createDataFrame([("short", 1, 5)], "dataset string, unit_id long, cycle long"))
    order = ("unit_id", "cycle")
    for share, tail_is_floor in ((0.2, True), (0.1, False), (0.0, True), (1.0, True)):
        want = windows.tail_split(rows, "dataset", order, share, tail_is_floor).select("dataset", *order, "is_validation")
        marked = windows.mark_tail(rows.filter("cycle % 2 = 0"), rows, "dataset", order, share, tail_is_floor).select(*want.columns)
        assert sorted(marked.collect()) == sorted(want.filter("cycle % 2 = 0").collect())


def test_rolling_values_move_together(spark):
    # Made up: one engine, and one value missing.
    rows = spark.createDataFrame([(1, i, float(i * i), None if i == 3 else float(i)) for i in range(1, 10)], "unit_id long, pos long, a double, b double")
    found = windows.rolling_stats(rows, ["a", "b"], 3, pos_block=12)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # One lag for each earlier row, however many columns there are.
    assert plan.count("lag(") == 2
    got = {r.pos: r for r in found.collect()}
    assert [got[i].MAa for i in (1, 2)] == [None, None] and got[3].MAa == pytest.approx(14 / 3) and got[3].STDa == pytest.approx(4.041452)
    assert [p for p, r in sorted(got.items()) if r.STDb is None] == [1, 2, 3, 4, 5] and got[6].STDb == 1
