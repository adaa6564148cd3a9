"""Softmax heads on embeddings that the tests draw at random."""

import numpy as np
import pytest

from fleetlife.operators import heads


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 3, 90)
    x = rng.standard_normal((90, 4)) + 2 * np.eye(4)[y]
    return spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "x array<double>, y int")


@pytest.mark.parametrize("shard_rows", [1000, 20])
def test_head_does_not_depend_on_partitions(rows, shard_rows):
    one, eight = (heads.train_head(heads.dealt_out(rows.repartition(n), shard_rows), rows.repartition(n), 4, 3, 2, 0.05, 0.9) for n in (1, 8))
    assert one.history == eight.history
    assert np.array_equal(one.weights, eight.weights) and np.array_equal(one.bias, eight.bias)
    assert heads.head_accuracy(rows, one) > 0.7


def test_best_epoch_stays(rows):
    # Far too large a learning rate makes the accuracy jump up and down.
    head = heads.train_head(heads.dealt_out(rows), rows, 4, 3, 6, 5.0, 0.9)
    assert heads.head_accuracy(rows, head) == max(e.val.accuracy for e in head.history) == head.history[head.kept].val.accuracy


def test_mini_batches_cross_arrow_batches():
    import pandas as pd
    parts = [pd.DataFrame({"x": [np.array([float(i)]) for i in ids], "y": list(ids)}) for ids in (range(3), range(0), range(3, 10))]
    assert [y.tolist() for _, y in heads._mini_batches(parts, 4)] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_figures_are_taken_before_each_update(spark):
    """The first batch is scored by a head that knows nothing, the second by one that has seen the first."""
    rows = spark.createDataFrame([([1.0, 0.0], 0)] * 2, "x array<double>, y int")
    epoch = heads.train_head(heads.dealt_out(rows), rows, 2, 2, 1, 1.0, 0.9, batch_size=1).history[0]
    after_one = np.log1p(np.exp(-2.0))     # weights and bias have moved by half in favour of class 0, and against class 1
    assert epoch.train == (2, pytest.approx((np.log(2) + after_one) / 2), 1.0)
    assert epoch.val.loss < after_one


def test_fine_tuning_keeps_and_records_the_best_epoch(spark, sf_small, tmp_path):
    from fleetlife.plans import heads as jobs
    log = jobs.fine_tune_image_head(spark, sf_small, epochs=9, out_dir=str(tmp_path)).collect()
    val = [r for r in log if r.phase == "val"]
    best = max(val, key=lambda r: (r.accuracy, -r.epoch))
    assert best.accuracy >= 0.9 and {r.epoch for r in log if r.kept} == {best.epoch} and sum(r.kept for r in log) == 2
    so_far = 0.0
    for r in sorted(log, key=lambda r: (r.epoch, r.phase)):     # train comes before val
        so_far = max(so_far, r.accuracy) if r.phase == "val" else so_far
        assert r.best_val_acc == so_far
    rows = jobs.labelled_embeddings(spark, sf_small).where("split = 'val'")
    assert heads.head_figures(rows, heads.load_head(spark, str(tmp_path / "head"))) == (best.n, best.loss, best.accuracy)
    logged = spark.read.parquet(str(tmp_path / "run_metrics.parquet")).orderBy("step").collect()
    assert [r.value for r in logged] == [r.best_val_acc for r in sorted(log, key=lambda r: (r.epoch, r.phase))]
