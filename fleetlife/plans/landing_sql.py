"""DuckDB statements for the text landing jobs of :mod:`.landing`."""

from __future__ import annotations

from ..schema import READING_VALUES
from ..sources.text import INTEGER, NUMBER, READING_FILE, TRUTH_FILE

_VALUES = ", ".join(
    f"CASE WHEN lower(tok[{i + 3}]) = 'nan' THEN NULL ELSE CAST(tok[{i + 3}] AS DOUBLE) END AS {c}"
    for i, c in enumerate(READING_VALUES))

_READ = f"""
rl AS (SELECT path, line_no, line, string_split_regex(trim(regexp_replace(line, '\\r$', '')), ' +') AS tok,
              replace(replace(line, ' ', ''), chr(13), '') = '' AS blank
       FROM sensor_lines WHERE regexp_matches(path, '{READING_FILE}')),
rg AS (SELECT *, NOT blank AND len(tok) = 26 AND regexp_matches(tok[1], '{INTEGER}')
                 AND regexp_matches(tok[2], '{INTEGER}')
                 AND list_bool_and(list_transform(tok[3:26], lambda t: regexp_matches(t, '{NUMBER}') OR lower(t) = 'nan'))
                 AS ok
       FROM rl)"""

INGEST_SENSOR_TEXT_SQL = f"""WITH {_READ}
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '{READING_FILE}', 3) AS dataset,
       regexp_extract(path, '{READING_FILE}', 2) AS split, CAST(tok[1] AS BIGINT) AS file_unit,
       CAST(tok[2] AS BIGINT) AS cycle, {_VALUES}, path, line_no
FROM rg WHERE ok"""

_TRUTH = f"""
tl AS (SELECT path, line_no, trim(regexp_replace(line, '\\r$', '')) AS c,
              replace(replace(line, ' ', ''), chr(13), '') = '' AS blank
       FROM sensor_lines WHERE regexp_matches(path, '{TRUTH_FILE}')),
tn AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no) AS pos,
              regexp_matches(c, '{INTEGER}') AS ok FROM tl WHERE NOT blank)"""

INGEST_TRUTH_TEXT_SQL = f"""WITH {_TRUTH}
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '{TRUTH_FILE}', 2) AS dataset,
       pos AS file_unit, CAST(c AS BIGINT) AS more, path, line_no
FROM tn WHERE ok"""

INGEST_FILE_REPORT_SQL = f"""WITH {_READ}, {_TRUTH},
allr AS (SELECT path, 'readings' AS kind, ok, blank FROM rg
         UNION ALL SELECT path, 'truth', NOT blank AND regexp_matches(c, '{INTEGER}'), blank FROM tl)
SELECT path, kind, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_good,
       count(*) FILTER (WHERE blank) AS n_blank, count(*) FILTER (WHERE NOT ok AND NOT blank) AS n_bad
FROM allr GROUP BY path, kind"""
