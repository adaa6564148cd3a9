"""DuckDB statements for the run-log jobs of :mod:`.runs`."""

from __future__ import annotations

from .sensors_sql import not_nan

_EPOCHS = f"""
ep AS (SELECT run_id, epoch, phase, CAST(sum(n) AS BIGINT) AS n,
              CASE WHEN count(*) FILTER (WHERE loss IS NULL OR NOT {not_nan('loss')}) = 0
                   THEN sum(loss * n) / sum(n) END AS loss,
              sum(correct) / sum(n) AS accuracy
       FROM epoch_batches GROUP BY run_id, epoch, phase)"""

EPOCH_METRICS_SQL = f"WITH {_EPOCHS} SELECT * FROM ep"

BEST_EPOCH_SQL = f"""WITH {_EPOCHS}
SELECT run_id, CAST(arg_max(epoch, (accuracy, -epoch)) AS INTEGER) AS best_epoch, max(accuracy) AS best_accuracy
FROM ep WHERE phase = 'val' GROUP BY run_id"""

RUNNING_BEST_METRIC_SQL = f"""WITH {_EPOCHS}
SELECT run_id, epoch, greatest(coalesce(max(accuracy) OVER (PARTITION BY run_id ORDER BY epoch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0), 0) AS best_so_far
FROM ep WHERE phase = 'val'"""

_VALS = f"""
m AS (SELECT DISTINCT * FROM run_metrics),
mv AS (SELECT * FROM m WHERE value IS NOT NULL AND {not_nan('value')})"""

EARLY_STOP_EPOCH_SQL = f"""WITH {_VALS},
v AS (SELECT run_id, step, arg_max(value, logged_at) AS value FROM mv WHERE metric = 'val_loss'
      AND run_id IN (SELECT run_id FROM runs WHERE run_type = 'train') GROUP BY run_id, step),
p AS (SELECT *, min(value) OVER (PARTITION BY run_id ORDER BY step
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min FROM v),
s AS (SELECT run_id, min(step) FILTER (WHERE prev_min IS NOT NULL AND value >= prev_min) AS stop_epoch
      FROM p GROUP BY run_id)
SELECT r.run_id, CAST(any_value(s.stop_epoch) AS INTEGER) AS stop_epoch,
       min(v.value) FILTER (WHERE s.stop_epoch IS NULL OR v.step < s.stop_epoch) AS best_val_loss
FROM runs r LEFT JOIN v USING (run_id) LEFT JOIN s USING (run_id) WHERE r.run_type = 'train' GROUP BY r.run_id"""

_SWEEP = f"""{_VALS},
ch AS (SELECT run_id, parent_run_id FROM runs WHERE run_type = 'sweep_child'),
sv AS (SELECT ch.parent_run_id, mv.run_id, mv.step, max(mv.value) AS v
       FROM mv JOIN ch USING (run_id) WHERE mv.metric = 'best_val_acc' GROUP BY ALL),
own AS (SELECT *, max(v) OVER (PARTITION BY run_id ORDER BY step
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS own_best FROM sv),
lead AS (SELECT parent_run_id, step, max(max(v)) OVER (PARTITION BY parent_run_id ORDER BY step
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS leader
         FROM sv GROUP BY parent_run_id, step),
pr AS (SELECT ch.parent_run_id, ch.run_id,
              CAST(min(o.step) FILTER (WHERE o.step >= 10 AND o.own_best < l.leader / 1.15) AS INTEGER) AS pruned_step
       FROM ch LEFT JOIN own o USING (run_id) LEFT JOIN lead l ON l.parent_run_id = o.parent_run_id AND l.step = o.step
       GROUP BY ch.parent_run_id, ch.run_id)"""

BANDIT_PRUNE_SQL = f"WITH {_SWEEP} SELECT parent_run_id, run_id, pruned_step FROM pr"

SWEEP_LEADERBOARD_SQL = f"""WITH {_SWEEP},
fb AS (SELECT mv.run_id, arg_max(mv.value, (mv.step, mv.logged_at)) AS final_best
       FROM mv JOIN ch USING (run_id) WHERE mv.metric = 'best_val_acc' GROUP BY mv.run_id),
j AS (SELECT r.parent_run_id, r.run_id, r.params.learning_rate AS learning_rate, r.params.momentum AS momentum,
             r.status, fb.final_best, pr.pruned_step
      FROM runs r LEFT JOIN fb USING (run_id) LEFT JOIN pr USING (run_id) WHERE r.run_type = 'sweep_child')
SELECT *, CAST(row_number() OVER (PARTITION BY parent_run_id ORDER BY final_best DESC NULLS LAST, run_id)
               AS INTEGER) AS rank FROM j"""

_LAST = f"""
m AS (SELECT DISTINCT * FROM run_metrics),
ch AS (SELECT run_id, parent_run_id, iteration, params.model_family AS model_family FROM runs
       WHERE run_type = 'search_child')"""

RUN_METRICS_PIVOT_SQL = f"""WITH {_LAST},
lv AS (SELECT ch.parent_run_id, ch.iteration, m.metric,
              arg_max(CASE WHEN {not_nan('m.value')} THEN m.value END, (m.step, m.logged_at)) AS value
       FROM m JOIN ch USING (run_id) GROUP BY ALL)
SELECT parent_run_id, metric,
       {", ".join(f"max(value) FILTER (WHERE iteration = {k}) AS it{k}" for k in range(20))}
FROM lv GROUP BY parent_run_id, metric"""


def _best(metric: str, highest: bool) -> str:
    key = "value" if highest else "-value"
    return f"""
SELECT parent_run_id, '{metric}' AS metric, arg_max(run_id, ({key}, -run_id)) AS run_id,
       arg_max(iteration, ({key}, -run_id)) AS iteration, arg_max(value, ({key}, -run_id)) AS value,
       arg_max(model_family, ({key}, -run_id)) AS model_family
FROM lv WHERE metric = '{metric}' GROUP BY parent_run_id"""


BEST_RUN_SQL = f"""WITH {_LAST},
mv AS (SELECT * FROM m WHERE value IS NOT NULL AND {not_nan('value')}),
lv AS (SELECT ch.parent_run_id, m.run_id, ch.iteration, ch.model_family, m.metric,
              arg_max(m.value, (m.step, m.logged_at)) AS value
       FROM mv m JOIN ch USING (run_id) GROUP BY ALL)
{_best("AUC_weighted", True)}
UNION ALL
{_best("log_loss", False)}"""
