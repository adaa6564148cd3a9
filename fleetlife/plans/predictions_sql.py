"""DuckDB statements for the prediction-log jobs of :mod:`.predictions`."""

from __future__ import annotations

from .sensors_sql import CLEAN_CTE, LABELS_CTE, TRUTH_CTE, not_nan

_LP = f"""WITH {CLEAN_CTE}, {TRUTH_CTE}, {LABELS_CTE},
preds AS (SELECT * REPLACE (CASE WHEN {not_nan('score')} THEN score END AS score)
          FROM (SELECT DISTINCT ON (prediction_id) * FROM predictions)),
lp AS (SELECT p.*, l.split, CAST(CASE WHEN l.RUL <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label1
       FROM preds p JOIN labels l USING (unit_id, cycle)),
cc AS (SELECT model_name, model_version,
              count(*) FILTER (WHERE label1 = 1 AND predicted = 1) AS tp,
              count(*) FILTER (WHERE label1 = 0 AND predicted = 1) AS fp,
              count(*) FILTER (WHERE label1 = 1 AND predicted = 0) AS fn,
              count(*) FILTER (WHERE label1 = 0 AND predicted = 0) AS tn,
              count(*) AS n
       FROM lp GROUP BY model_name, model_version)"""

CONFUSION_MATRIX_SQL = f"""{_LP}
SELECT model_name, model_version, CAST(label AS INTEGER) AS label, CAST(predicted AS INTEGER) AS predicted,
       CASE WHEN label = 0 AND predicted = 0 THEN tn WHEN label = 0 THEN fp
            WHEN predicted = 0 THEN fn ELSE tp END AS n
FROM cc, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, predicted)"""

PRECISION_RECALL_SQL = f"""{_LP}
SELECT model_name, model_version, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cc"""

ACCURACY_SQL = f"""{_LP}
SELECT model_name, model_version, count(*) AS n, count(*) FILTER (WHERE predicted = label1) AS correct,
       count(*) FILTER (WHERE predicted = label1) / count(*) AS accuracy
FROM lp GROUP BY ALL"""

LOG_LOSS_SQL = f"""{_LP}
SELECT model_name, model_version, count(*) AS n,
       avg(CASE WHEN label1 = 1 THEN -ln(least(greatest(score, 1e-15), 1 - 1e-15))
                ELSE -ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)) END) AS log_loss
FROM lp WHERE score IS NOT NULL GROUP BY ALL"""


def _auc(groups: str) -> str:
    return f"""
sc AS (SELECT {groups}, score, count(*) FILTER (WHERE label1 = 1) AS pos,
              count(*) FILTER (WHERE label1 = 0) AS neg
       FROM lp WHERE score IS NOT NULL GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {groups} ORDER BY score
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM sc),
auc AS (SELECT {groups}, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
        FROM r GROUP BY ALL)"""


AUC_SQL = f"""{_LP}, {_auc("model_name, model_version")}
SELECT * FROM auc"""

BALANCED_ACCURACY_SQL = f"""{_LP}
SELECT model_name, model_version,
       (coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0)
        + coalesce(CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END, 0))
       / ((CASE WHEN tp + fn > 0 THEN 1 ELSE 0 END) + (CASE WHEN tn + fp > 0 THEN 1 ELSE 0 END))
       AS balanced_accuracy FROM cc"""

PRECISION_WEIGHTED_SQL = f"""{_LP}
SELECT model_name, model_version,
       (CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END) * (tp + fn) / n
       + (CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END) * (tn + fp) / n AS precision_weighted
FROM cc"""

AVERAGE_PRECISION_WEIGHTED_SQL = f"""{_LP},
pc AS (SELECT model_name, model_version, 1 AS c, score AS s, label1 = 1 AS hit FROM lp WHERE score IS NOT NULL
       UNION ALL
       SELECT model_name, model_version, 0, 1 - score, label1 = 0 FROM lp WHERE score IS NOT NULL),
sc AS (SELECT model_name, model_version, c, s, count(*) FILTER (WHERE hit) AS tp, count(*) AS al
       FROM pc GROUP BY ALL),
r AS (SELECT *, sum(tp) OVER w AS tp_at, sum(al) OVER w AS al_at FROM sc
      WINDOW w AS (PARTITION BY model_name, model_version, c ORDER BY s DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ap AS (SELECT model_name, model_version, c, sum(tp * tp_at / al_at) / sum(tp) AS ap,
              sum(tp) AS npos, sum(al) AS n FROM r GROUP BY ALL)
SELECT model_name, model_version, sum(CASE WHEN npos > 0 THEN ap * npos / n END) AS average_precision_weighted
FROM ap GROUP BY ALL"""

EVALUATE_MODELS_BY_SPLIT_SQL = f"""{_LP}, {_auc("model_name, model_version, split")},
card AS (SELECT model_name, model_version, split, count(*) AS n,
                count(*) FILTER (WHERE predicted = label1) / count(*) AS accuracy,
                count(*) FILTER (WHERE label1 = 1 AND predicted = 1) AS tp,
                count(*) FILTER (WHERE predicted = 1) AS pp, count(*) FILTER (WHERE label1 = 1) AS ap
         FROM lp GROUP BY ALL)
SELECT c.model_name, c.model_version, c.split, c.n, c.accuracy,
       CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
       CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS recall, a.auc
FROM card c LEFT JOIN auc a USING (model_name, model_version, split)"""

LATEST_PREDICTION_PER_UNIT_SQL = f"""
WITH p AS (SELECT * REPLACE (CASE WHEN {not_nan('score')} THEN score END AS score)
           FROM (SELECT DISTINCT ON (prediction_id) * FROM predictions))
SELECT model_name, unit_id,
       arg_max(model_version, (scored_at, prediction_id)) AS model_version,
       arg_max(cycle, (scored_at, prediction_id)) AS cycle,
       (arg_max({{'s': score}}, (scored_at, prediction_id))).s AS score,
       arg_max(predicted, (scored_at, prediction_id)) AS predicted,
       max(scored_at) AS scored_at, count(*) AS n_scored
FROM p GROUP BY model_name, unit_id"""

WARNING_LEAD_TIME_SQL = f"""{_LP},
asked AS (SELECT model_name, unit_id, count(*) AS n_scored, min(l.RUL) AS lowest_rul, max(l.RUL) FILTER (WHERE predicted = 1) AS lead_cycles
          FROM preds JOIN labels l USING (unit_id, cycle) WHERE l.RUL IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN lead_cycles > 30 THEN 'early' WHEN lead_cycles <= 30 THEN 'timely' WHEN lowest_rul <= 30 THEN 'missed' ELSE 'open' END AS outcome
FROM asked"""
