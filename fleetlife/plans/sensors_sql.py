"""DuckDB statements for the reading jobs, over views named like the landed tables.

Each constant states, in plain SQL over views named like the tables
(``readings``, ``rul_truth``), what the Spark job of the same name returns.
The test suite runs both and compares them.
"""

from __future__ import annotations

from ..schema import MODEL_INPUTS, READING_VALUES, ROLLED, SCALED, SENSORS



def not_nan(c: str) -> str:
    """A NaN test that DuckDB cannot fold away from Parquet column statistics."""
    return f"NOT isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE))"


_VALS = ", ".join(f"CASE WHEN {not_nan(c)} THEN {c} END AS {c}" for c in READING_VALUES)
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in READING_VALUES)

# Clean readings: latest arrival per (unit_id, cycle), NaN as NULL.
CLEAN_CTE = f"""
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id, cycle
                                 ORDER BY received_at DESC, {_ORDER}) AS rn
    FROM (SELECT unit_id, cycle, {_VALS}, dataset, split, source_file, recorded_at, received_at
          FROM readings)) WHERE rn = 1)"""

TRUTH_CTE = """
truth AS (SELECT unit_id, max(more) AS more FROM (SELECT DISTINCT unit_id, dataset, more FROM rul_truth)
          GROUP BY unit_id)"""

CLEAN_READINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

RUL_RUN_TO_FAILURE_SQL = f"""WITH {CLEAN_CTE}
SELECT unit_id, cycle, max(cycle) OVER (PARTITION BY unit_id) - cycle AS RUL
FROM clean WHERE split = 'train'"""

RUL_CENSORED_SQL = f"""WITH {CLEAN_CTE}, {TRUTH_CTE}
SELECT c.unit_id, c.cycle, max(c.cycle) OVER (PARTITION BY c.unit_id) + t.more - c.cycle AS RUL
FROM clean c LEFT JOIN truth t USING (unit_id) WHERE c.split = 'test'"""

LABELS_CTE = f"""
labels AS (
  SELECT c.unit_id, c.cycle, c.split, c.dataset,
         CASE WHEN c.split = 'train' THEN max(c.cycle) OVER (PARTITION BY c.unit_id, c.split) - c.cycle
              ELSE max(c.cycle) OVER (PARTITION BY c.unit_id, c.split) + t.more - c.cycle END AS RUL
  FROM clean c LEFT JOIN truth t USING (unit_id))"""

LABEL_HORIZON_SQL = f"""WITH {CLEAN_CTE}, {TRUTH_CTE}, {LABELS_CTE}
SELECT unit_id, cycle, split, RUL, CAST(CASE WHEN RUL <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label1
FROM labels"""

FAILURE_CYCLE_PER_UNIT_SQL = f"""WITH {CLEAN_CTE}, {TRUTH_CTE}
SELECT unit_id, any_value(dataset) AS dataset, max(cycle) AS last_cycle, any_value(t.more) AS more,
       max(cycle) + any_value(t.more) AS failure_cycle
FROM clean c LEFT JOIN truth t USING (unit_id) WHERE split = 'test' GROUP BY unit_id"""

_FIT_SELECT = " UNION ALL ".join(
    f"SELECT dataset, '{c}' AS feature, min({'CAST(cycle AS DOUBLE)' if c == 'cycle_norm' else c}) AS min, "
    f"max({'CAST(cycle AS DOUBLE)' if c == 'cycle_norm' else c}) AS max FROM clean WHERE split = 'train' GROUP BY dataset"
    for c in SCALED)
FIT_CTE = f"fit AS ({_FIT_SELECT})"

MINMAX_FIT_SQL = f"WITH {CLEAN_CTE}, {FIT_CTE} SELECT * FROM fit"

CONSTANT_COLUMNS_SQL = f"""WITH {CLEAN_CTE}, {FIT_CTE}
SELECT dataset, feature, min AS value FROM fit WHERE min = max"""


def _scaled(c: str, src: str = "c") -> str:
    x = f"CAST({src}.cycle AS DOUBLE)" if c == "cycle_norm" else f"{src}.{c}"
    lo = f"(SELECT min FROM fit f WHERE f.dataset = {src}.dataset AND f.feature = '{c}')"
    hi = f"(SELECT max FROM fit f WHERE f.dataset = {src}.dataset AND f.feature = '{c}')"
    return f"CASE WHEN {hi} = {lo} THEN {x} - {lo} ELSE ({x} - {lo}) / ({hi} - {lo}) END AS {c}"


SCALED_CTE = f"""
scaled AS (SELECT c.unit_id, c.cycle, c.dataset, c.split, {", ".join(_scaled(c) for c in SCALED)}
           FROM clean c)"""

MINMAX_APPLY_SQL = f"""WITH {CLEAN_CTE}, {FIT_CTE}, {SCALED_CTE}
SELECT unit_id, cycle, dataset, {", ".join(SCALED)} FROM scaled"""

_ROLL = ", ".join(
    f"CASE WHEN count({c}) OVER w = 5 THEN avg({c}) OVER w END AS MA{c}, "
    f"CASE WHEN count({c}) OVER w = 5 THEN stddev_samp({c}) OVER w END AS STD{c}"
    for c in ROLLED)


def _rolled_cte(where: str = "TRUE") -> str:
    return f"""
rolled AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle) AS pos, {_ROLL}
           FROM scaled WHERE {where} WINDOW w AS (PARTITION BY unit_id ORDER BY cycle
                                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))"""


ROLLED_CTE = _rolled_cte()
TRAIN_ROLLED_CTE = _rolled_cte("split = 'train'")

ROLLING_FEATURES_SQL = f"""WITH {CLEAN_CTE}, {FIT_CTE}, {SCALED_CTE}, {ROLLED_CTE}
SELECT unit_id, cycle, {", ".join("MA" + c for c in ROLLED)}, {", ".join("STD" + c for c in ROLLED)}
FROM rolled"""

TRAIN_FEATURES_CTE = f"""
trainf AS (
  SELECT dataset, unit_id, cycle, max(cycle) OVER (PARTITION BY unit_id) - cycle AS RUL,
         CAST(CASE WHEN max(cycle) OVER (PARTITION BY unit_id) - cycle <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label1,
         {", ".join(MODEL_INPUTS)}, pos
  FROM rolled WHERE split = 'train'),
trimmed AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY unit_id, cycle) AS gpos,
                   count(*) OVER (PARTITION BY dataset) AS n
            FROM trainf WHERE pos > 45)"""

PREPARE_TRAINING_FEATURES_SQL = f"""WITH {CLEAN_CTE}, {FIT_CTE}, {SCALED_CTE}, {TRAIN_ROLLED_CTE}, {TRAIN_FEATURES_CTE}
SELECT dataset, unit_id, cycle, RUL, label1, {", ".join(MODEL_INPUTS)},
       gpos > n - floor(0.2 * n) AS is_validation
FROM trimmed"""

SPLIT_TAIL_ROWS_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT dataset, unit_id, cycle, row_number() OVER (PARTITION BY unit_id ORDER BY cycle) AS upos
      FROM clean WHERE split = 'train'),
k AS (SELECT dataset, unit_id, cycle, row_number() OVER (PARTITION BY dataset ORDER BY unit_id, cycle) AS pos,
             count(*) OVER (PARTITION BY dataset) AS n FROM t WHERE upos > 45)
SELECT dataset, unit_id, cycle, pos, pos > n - floor(0.2 * n) AS is_validation FROM k"""

TRIM_WARMUP_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT unit_id, cycle, row_number() OVER (PARTITION BY unit_id ORDER BY cycle) AS pos
      FROM clean WHERE split = 'train')
SELECT unit_id, cycle, pos FROM t WHERE pos > 45"""

_TEST_ROLL = ", ".join(
    f"CASE WHEN count({c}) OVER w = 5 THEN avg({c}) OVER w END AS MA{c}, "
    f"CASE WHEN count({c}) OVER w = 5 THEN stddev_samp({c}) OVER w END AS STD{c}"
    for c in ROLLED)
PREPARE_TEST_LATEST_STATE_SQL = f"""WITH {CLEAN_CTE}, {TRUTH_CTE}, {FIT_CTE}, {SCALED_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle DESC) AS rk, {_TEST_ROLL}
      FROM scaled WHERE split = 'test'
      WINDOW w AS (PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT r.dataset, r.unit_id, r.cycle, t.more AS RUL,
       CAST(CASE WHEN t.more <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label1, {", ".join("r." + c for c in MODEL_INPUTS)}
FROM r LEFT JOIN truth t USING (unit_id) WHERE rk = 1"""

UNIT_LAST_CYCLE_SQL = f"""WITH {CLEAN_CTE}
SELECT unit_id, arg_max(dataset, cycle) AS dataset, arg_max(split, cycle) AS split, max(cycle) AS last_cycle
FROM clean GROUP BY unit_id"""

UNIT_ROW_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT unit_id, count(*) AS n_rows, min(cycle) AS first_cycle, max(cycle) AS last_cycle
FROM clean GROUP BY unit_id"""

DISTINCT_UNITS_SQL = """SELECT dataset, split, count(DISTINCT unit_id) AS n_units FROM readings
GROUP BY dataset, split"""

UNIT_LAST_LABEL_SQL = f"""WITH {CLEAN_CTE}, {TRUTH_CTE}, {LABELS_CTE}
SELECT unit_id, max(cycle) AS last_cycle,
       CAST(arg_max(CASE WHEN RUL <= 30 THEN 1 ELSE 0 END, cycle) AS INTEGER) AS label1
FROM labels WHERE split = 'test' GROUP BY unit_id"""

FILTER_MIN_HISTORY_SQL = f"""WITH {CLEAN_CTE}
SELECT * FROM clean WHERE unit_id IN (SELECT unit_id FROM clean GROUP BY unit_id HAVING count(*) >= 50)"""

LATEST_READING_PER_UNIT_SQL = f"""WITH {CLEAN_CTE}
SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle DESC) AS rk
                           FROM clean) WHERE rk = 1"""

LATEST_N_READINGS_SQL = f"""WITH {CLEAN_CTE}
SELECT unit_id, cycle, {", ".join(READING_VALUES)}, CAST(rk AS INTEGER) AS rank_from_end
FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle DESC) AS rk FROM clean)
WHERE rk <= 5"""

LABEL_DISTRIBUTION_SQL = f"""WITH {CLEAN_CTE}, {TRUTH_CTE}, {LABELS_CTE},
l AS (SELECT dataset, split, CAST(CASE WHEN RUL <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label1 FROM labels)
SELECT dataset, split, label1, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, split) AS share
FROM l GROUP BY dataset, split, label1"""

_DESC_COLS = ["cycle", "RUL", "label1"] + SCALED
_DESC = " UNION ALL ".join(
    f"SELECT dataset, '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM d GROUP BY dataset"
    for c in _DESC_COLS)
DESCRIBE_COLUMNS_SQL = f"""WITH {CLEAN_CTE}, {FIT_CTE}, {SCALED_CTE},
d AS (SELECT s.* REPLACE (CAST(s.cycle AS DOUBLE) AS cycle),
             CAST(max(s.cycle) OVER (PARTITION BY s.unit_id) - s.cycle AS DOUBLE) AS RUL,
             CAST(CASE WHEN max(s.cycle) OVER (PARTITION BY s.unit_id) - s.cycle <= 30 THEN 1 ELSE 0 END AS DOUBLE) AS label1
      FROM scaled s WHERE split = 'train')
{_DESC}"""

TABLE_SHAPE_SQL = f"""WITH {CLEAN_CTE}, {TRUTH_CTE}, {FIT_CTE}, {SCALED_CTE}, {TRAIN_ROLLED_CTE}, {TRAIN_FEATURES_CTE}
SELECT 'training_features' AS "table", dataset, count(*) AS n_rows, CAST(53 AS INTEGER) AS n_columns,
       count(DISTINCT unit_id) AS n_units FROM trimmed GROUP BY dataset
UNION ALL
SELECT 'test_latest', dataset, count(*), CAST(53 AS INTEGER), count(DISTINCT unit_id)
FROM (SELECT unit_id, arg_max(dataset, cycle) AS dataset FROM clean WHERE split = 'test' GROUP BY unit_id)
GROUP BY dataset"""

CLEANING_REPORT_SQL = f"""
WITH r AS (SELECT unit_id, cycle, {_VALS}, dataset, split, source_file, recorded_at, received_at FROM readings),
k AS (SELECT unit_id, cycle, count(*) AS n, count(DISTINCT r) AS v FROM r GROUP BY unit_id, cycle)
SELECT CAST(sum(n) AS BIGINT) AS n_input, CAST(sum(n) - sum(v) AS BIGINT) AS n_exact_repeats,
       CAST(sum(v) - count(*) AS BIGINT) AS n_superseded, count(*) AS n_clean FROM k"""

SCREEN_SENSOR_SPIKES_SQL = f"""WITH {CLEAN_CTE},
long AS (UNPIVOT (SELECT unit_id, cycle, dataset, round(setting1) AS a, round(setting2) AS b, round(setting3) AS c, {', '.join(SENSORS)} FROM clean)
         ON {', '.join(SENSORS)} INTO NAME sensor VALUE value),
usual AS (SELECT dataset, a, b, c, sensor, median(abs(value)) AS typical FROM long WHERE a + b + c IS NOT NULL GROUP BY ALL)
SELECT unit_id, cycle, sensor, value, typical, abs(value) / typical AS ratio
FROM long JOIN usual USING (dataset, a, b, c, sensor) WHERE typical > 0 AND abs(value) > 5 * typical"""
