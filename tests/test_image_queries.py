import io
import os
import zipfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from fleetlife.plans import images


def _files(folder):
    return pq.read_table(os.path.join(folder, "image_files.parquet")).to_pylist()


def test_shuffle_batches_cover_each_epoch(spark, sf_small):
    a = images.shuffle_batches(spark, sf_small, epochs=3, seed=7)
    rows = a.collect()
    n = images.scan_rows(spark, sf_small).filter(F.col("split") == "train").count()
    for e in range(3):
        ep = [r for r in rows if r.epoch == e]
        assert len({r.path for r in ep}) == n == len(ep)
        sizes = {}
        for r in ep:
            sizes[r.batch] = sizes.get(r.batch, 0) + 1
        nb = -(-n // 4)
        assert sorted(sizes) == list(range(nb))
        assert all(v == 4 for b, v in sizes.items() if b < nb - 1)
        assert sizes[nb - 1] == n - 4 * (nb - 1)
    again = images.shuffle_batches(spark, sf_small, epochs=3, seed=7).repartition(5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_explode_archives(spark, odd):
    got = {(r.archive, r.member): r for r in images.explode_image_archives(spark, odd).collect()}
    want = {}
    for a in pq.read_table(os.path.join(odd, "image_archives.parquet")).to_pylist():
        try:
            with zipfile.ZipFile(io.BytesIO(a["content"])) as z:
                for i in z.infolist():
                    if not i.is_dir() and not i.filename.startswith("__MACOSX/"):
                        want[(a["path"], i.filename)] = i.file_size
        except zipfile.BadZipFile:
            pass
    assert {k: v.size for k, v in got.items()} == want
