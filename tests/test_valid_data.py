"""Valid but unusual input that must not be lost, and metrics on crowded scores. All rows are made up for the tests."""

import numpy as np
import pytest
from fleetlife.plans import landing
from fleetlife.sources import requests as rq

READING = "{} 1 " + " ".join(["0.5"] * 24)


def _lines(spark, folder, rows):
    spark.createDataFrame(rows, "path string, line_no long, line string").write.parquet(f"{folder}/sensor_lines.parquet")
    return str(folder)


def test_oversized_integer_is_quarantined_and_numeric_set_name_kept(spark, tmp_path):
    folder = _lines(spark, tmp_path, [("d/train_001.txt", 1, READING.format(1)), ("d/train_001.txt", 2, READING.format("9" * 20))])
    got = landing.ingest_sensor_text(spark, folder).select("dataset", "file_unit").collect()
    assert [tuple(r) for r in got] == [("001", 1)]
    assert landing.ingest_file_report(spark, folder).first()["n_good"] == 1


def test_no_good_truth_line_gives_an_empty_table(spark, tmp_path):
    folder = _lines(spark, tmp_path, [("d/RUL_001.txt", 1, "x")])
    assert landing.ingest_truth_text(spark, folder).count() == 0


def test_request_without_rows_is_decoded_when_all_need_an_answer(spark):
    body = '{"columns": ["id"], "index": [], "data": []}'
    asked = spark.createDataFrame([(1, body)], "request_id long, body string")
    assert rq.decode_split_json(asked, keys=("request_id",), check_columns=True).count() == 1
