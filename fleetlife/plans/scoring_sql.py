"""DuckDB statements for the scoring jobs of :mod:`.scoring`, with the example model."""

from __future__ import annotations

from ..schema import EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS, MODEL_INPUTS, READING_VALUES
from .sensors_sql import (CLEAN_CTE, FIT_CTE, PREPARE_TEST_LATEST_STATE_SQL,
                          PREPARE_TRAINING_FEATURES_SQL, SCALED_CTE, _ROLL)


def margin_sql(weights=EXAMPLE_WEIGHTS, intercept=EXAMPLE_INTERCEPT) -> str:
    terms = " + ".join(f"{float(w)!r} * {c}" for w, c in zip(weights, MODEL_INPUTS))
    return f"({float(intercept)!r} + {terms})"


SCORE_FLEET_LATEST_SQL = f"""WITH {CLEAN_CTE}, {FIT_CTE}, {SCALED_CTE},
l5 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle DESC) AS rk FROM scaled)
       WHERE rk <= 5),
r AS (SELECT *, count(*) OVER (PARTITION BY unit_id) AS nseen, {_ROLL} FROM l5
      WINDOW w AS (PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
m AS (SELECT unit_id, dataset, cycle AS last_cycle, {margin_sql()} AS mg,
             CASE WHEN nseen < 5 THEN 'short' WHEN {margin_sql()} IS NULL THEN 'missing' ELSE 'ok' END AS st
      FROM r WHERE rk = 1)
SELECT unit_id, dataset, last_cycle, CASE WHEN st = 'ok' THEN mg END AS margin,
       CASE WHEN st = 'ok' THEN CAST(mg > 0 AS INTEGER) END AS prediction, st AS status FROM m"""

FLEET_RISK_WATCHLIST_SQL = f"""WITH s AS ({SCORE_FLEET_LATEST_SQL})
SELECT dataset, CAST(rank AS INTEGER) AS rank, unit_id, last_cycle, margin, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY margin DESC, unit_id) AS rank
  FROM s WHERE status = 'ok') WHERE rank <= 10"""

FORMAT_SENSOR_RESPONSE_SQL = f"""WITH s AS ({SCORE_FLEET_LATEST_SQL})
SELECT unit_id, CAST(prediction AS VARCHAR) AS response, status FROM s"""

PREDICT_FIXED_WEIGHTS_SQL = f"""WITH tr AS ({PREPARE_TRAINING_FEATURES_SQL}), te AS ({PREPARE_TEST_LATEST_STATE_SQL}),
rows AS (SELECT unit_id, cycle, CASE WHEN is_validation THEN 'validation' ELSE 'train' END AS split, label1,
                {", ".join(MODEL_INPUTS)} FROM tr
         UNION ALL SELECT unit_id, cycle, 'test', label1, {", ".join(MODEL_INPUTS)} FROM te)
SELECT unit_id, cycle, split, label1, {margin_sql()} AS margin, 1 / (1 + exp(-{margin_sql()})) AS probability,
       CAST({margin_sql()} > 0 AS INTEGER) AS prediction FROM rows"""

ASSEMBLE_FEATURE_VECTORS_SQL = f"""WITH tr AS ({PREPARE_TRAINING_FEATURES_SQL})
SELECT unit_id, cycle, [{", ".join(f"CAST({c} AS FLOAT)" for c in MODEL_INPUTS)}] AS features,
       label1 AS label, is_validation FROM tr"""

_NAMES = ["id", "cycle"] + READING_VALUES


def _val(name: str) -> str:
    return (f"CASE WHEN list_position(cols, '{name}') IS NOT NULL AND list_position(cols, '{name}') > 0 THEN "
            f"json_extract_string(body, '$.data[' || pos || '][' || (list_position(cols, '{name}') - 1) || ']') END")


DECODE_SCORE_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM score_requests),
p AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                         AND json_type(body, '$.columns') = 'ARRAY' AND json_type(body, '$.index') = 'ARRAY'
                         AND json_type(body, '$.data') = 'ARRAY' END, false) AS ok FROM r),
good AS (SELECT request_id, sent_at, body, CAST(json_extract_string(body, '$.columns[*]') AS VARCHAR[]) AS cols,
                unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
         FROM p WHERE ok)
SELECT request_id, sent_at, CAST(pos AS INTEGER) AS pos,
       TRY_CAST(json_extract_string(body, '$.index[' || pos || ']') AS BIGINT) AS idx,
       CAST(TRY_CAST({_val("id")} AS DOUBLE) AS BIGINT) AS unit_id,
       CAST(TRY_CAST({_val("cycle")} AS DOUBLE) AS BIGINT) AS cycle,
       {", ".join(f"TRY_CAST({_val(c)} AS DOUBLE) AS {c}" for c in READING_VALUES)}, 'ok' AS status
FROM good
UNION ALL
SELECT request_id, sent_at, 0, NULL, NULL, NULL, {", ".join("NULL" for _ in READING_VALUES)}, 'bad_json'
FROM p WHERE NOT ok"""
