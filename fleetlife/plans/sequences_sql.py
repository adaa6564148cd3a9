"""DuckDB statements for the window jobs of :mod:`.sequences`."""

from __future__ import annotations

from ..schema import BASE
from .sensors_sql import CLEAN_CTE, FIT_CTE, LABELS_CTE, SCALED_CTE, TRUTH_CTE

_RS = " + ".join(f"coalesce({c}, 0)" for c in BASE)
_RN = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in BASE)

_ROWS = f"""WITH {CLEAN_CTE}, {TRUTH_CTE}, {LABELS_CTE}, {FIT_CTE}, {SCALED_CTE},
sl AS (SELECT s.*, CAST(CASE WHEN l.RUL <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label1,
              {_RS} AS rs, {_RN} AS rn
       FROM scaled s JOIN labels l USING (unit_id, cycle))"""

_SLIDE = f"""{_ROWS},
tr AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle) AS pos FROM sl WHERE split = 'train'),
win AS (SELECT unit_id, label1, pos, count(*) OVER w AS cnt, first(cycle) OVER w AS first_cycle,
               lag(cycle) OVER (PARTITION BY unit_id ORDER BY pos) AS end_cycle,
               lag(dataset) OVER (PARTITION BY unit_id ORDER BY pos) AS dataset,
               sum(rn) OVER w AS n_null, sum(rs) OVER w AS value_sum
        FROM tr WINDOW w AS (PARTITION BY unit_id ORDER BY pos ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)),
ws AS (SELECT t.unit_id, t.pos, sum((p.pos - (t.pos - 50) + 1) * p.rs) AS weighted_sum
       FROM tr t JOIN tr p ON p.unit_id = t.unit_id AND p.pos BETWEEN t.pos - 50 AND t.pos - 1
       WHERE t.pos > 50 GROUP BY t.unit_id, t.pos),
dig AS (SELECT w.unit_id, w.first_cycle, w.end_cycle, w.label1, 50 AS n_steps, CAST(w.n_null AS INTEGER) AS n_null,
               w.value_sum, s.weighted_sum, w.dataset
        FROM win w JOIN ws s USING (unit_id, pos) WHERE w.cnt = 50)"""

SLIDING_SEQUENCES_SQL = f"""{_SLIDE}
SELECT unit_id, first_cycle, end_cycle, label1, n_steps, n_null, value_sum, weighted_sum FROM dig"""

SPLIT_TAIL_SEQUENCES_SQL = f"""{_SLIDE},
o AS (SELECT dataset, unit_id, end_cycle, row_number() OVER (PARTITION BY dataset ORDER BY unit_id, end_cycle) AS pos,
             count(*) OVER (PARTITION BY dataset) AS n FROM dig)
SELECT dataset, unit_id, end_cycle, pos, pos > floor(0.9 * n) AS is_validation FROM o"""

LATEST_SEQUENCES_SQL = f"""{_ROWS},
te AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle DESC) AS rk FROM sl WHERE split = 'test')
SELECT unit_id, min(cycle) AS first_cycle, max(cycle) AS end_cycle, arg_max(label1, cycle) AS label1,
       50 AS n_steps, CAST(sum(rn) AS INTEGER) AS n_null, sum(rs) AS value_sum, sum((51 - rk) * rs) AS weighted_sum
FROM te WHERE rk <= 50 GROUP BY unit_id HAVING count(*) = 50"""
