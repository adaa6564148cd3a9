import os

import numpy as np
import pytest
from fleetlife.plans import heads


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def test_transfer_head_accuracy(spark, sf_small, out):
    p = heads.train_transfer_head(spark, sf_small, out_dir=os.path.join(out, "head")).toPandas()
    assert len(p) > 0 and (p.label == p.predicted).mean() >= 0.9


def test_sweep_prunes_and_ranks(spark, sf_small, out):
    s = heads.sweep_image_head(spark, sf_small, epochs=6, out_dir=os.path.join(out, "sweep")).collect()
    assert len(s) == 8 and sorted(r.rank for r in s) == list(range(1, 9))
    assert all(0.0005 <= r.learning_rate <= 0.005 and 0.9 <= r.momentum <= 0.99 for r in s)
    assert sum(r.is_best for r in s) == 1
