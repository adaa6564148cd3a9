from pyspark.sql import functions as F

from fleetlife.operators import cleaning
from fleetlife.plans import sensors
from fleetlife.sources import persist


def test_scaler_round_trip_bit_for_bit(spark, odd, tmp_path):
    fit = sensors.minmax_fit(spark, odd)
    got = sensors.persist_fitted_scaler(spark, odd, str(tmp_path / "s")).collect()
    want = {(r.dataset, r.feature): (r.min, r.max) for r in fit.collect()}
    assert {(r.dataset, r.feature): (r.min, r.max) for r in got} == want
    for r in got:
        if r.min is not None:
            assert r.range_used == (1.0 if r.min == r.max else r.max - r.min)
    model = persist.load_scaler_model(str(tmp_path / "s"))
    clean = sensors.clean(spark, odd)
    a = model.transform(clean).select("unit_id", "cycle", "s2", "cycle_norm")
    b = sensors.minmax_apply(spark, odd).select("unit_id", "cycle", "s2", "cycle_norm")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_reads_back_unchanged(spark, odd, tmp_path):
    back = sensors.export_prepared_csv(spark, odd, str(tmp_path / "csv"))
    orig = sensors.prepare_training_features(spark, odd, str(tmp_path / "p"))
    assert back.schema == orig.schema
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_merge_equals_clean_and_is_idempotent(spark, odd, tmp_path):
    r = sensors.readings(spark, odd)
    whole = sensors.clean(spark, odd)
    cuts = [r.select(F.percentile_approx("received_at", q)).first()[0] for q in (0.1, 0.6, 0.95)]
    for i, cut in enumerate(cuts):
        merged = sensors.merge_readings_increment(spark, odd, cutoff=cut, out_dir=str(tmp_path / f"m{i}"))
        assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    table = str(tmp_path / "m1" / "clean")
    batch = r.filter(F.col("received_at") >= F.lit(cuts[1]))
    again = cleaning.merge_into(spark, table, batch, str(tmp_path / "stage2")).first()
    assert again.n_inserted == 0 and again.n_replaced == 0
    after = cleaning.read_clean_table(spark, table)
    assert after.exceptAll(whole).count() == 0 and whole.exceptAll(after).count() == 0


def test_cleaning_report_counts(spark, odd):
    rep = sensors.clean_readings_report(spark, odd).first()
    assert rep.n_input == sensors.readings(spark, odd).count()
    assert rep.n_clean == sensors.clean(spark, odd).count()
    assert rep.n_input - rep.n_exact_repeats - rep.n_superseded == rep.n_clean


def test_scaler_model_takes_any_dataset_name(spark):
    name = "o'neil \\\\ b"  # made up
    statement = persist.scaler_statement([{"dataset": name, "feature": "cycle_norm", "min": 0.0, "max": 4.0}], ["cycle_norm"])
    rows = spark.createDataFrame([(name, 1)], "dataset string, cycle long")
    rows.createOrReplaceTempView("quoted")
    assert spark.sql(statement.replace("* EXCEPT ()", "*").replace("__THIS__", "quoted")).first()["cycle_norm"] == 0.25
