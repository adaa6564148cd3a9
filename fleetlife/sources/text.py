"""Landing of raw sensor and truth text files as typed tables.

The raw files arrive as lines (``path, line_no, line``), either from a table
of lines or from files read whole.  Reading lines hold the unit number within
the file, the cycle, 3 settings and 21 sensors separated by spaces; truth
lines hold one number, and line k (blank lines skipped) belongs to unit k of
the test file in the same folder.

Parsing is a single projection of built-in string and array functions
(no type inference, no Python).  Lines that do not parse are kept in a
quarantine table with a reason instead of being dropped silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import READING_VALUES

READING_FILE = r"(^|/)(train|test)_([^/]+)\.txt$"
TRUTH_FILE = r"(^|/)RUL_([^/]+)\.txt$"
INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
N_TOKENS = 26

TEXT_COLUMNS = (["folder", "dataset", "split", "file_unit", "cycle"] + READING_VALUES
                + ["path", "line_no"])
TRUTH_COLUMNS = ["folder", "dataset", "file_unit", "more", "path", "line_no"]


def clean_line(line: F.Column) -> F.Column:
    """The line without a trailing carriage return and outer spaces."""
    return F.trim(F.regexp_replace(line, r"\r$", ""))


def _blank(line: F.Column) -> F.Column:
    return F.regexp_replace(line, r"[ \r]", "") == F.lit("")


def _integer(token: F.Column) -> F.Column:
    """The token as a 64-bit integer; NULL if it isn't one or is too large."""
    return F.when(token.rlike(INTEGER), token.try_cast("long"))


def folder_of(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Tokenise reading lines; adds ``_ok`` and ``reason`` and the typed columns.

    A good line has exactly 26 space-separated tokens: two integers, then 24
    numbers, where ``nan`` (any case) stands for NULL.
    """
    tok = F.split(clean_line(F.col("line")), " +")
    d = lines.filter(F.col("path").rlike(READING_FILE)).withColumn("_tok", tok)
    vals = F.slice(F.col("_tok"), 3, N_TOKENS - 2)
    is_num = F.forall(vals, lambda t: t.rlike(NUMBER) | (F.lower(t) == F.lit("nan")))
    ints = _integer(F.col("_tok")[0]).isNotNull() & _integer(F.col("_tok")[1]).isNotNull()
    reason = (F.when(_blank(F.col("line")), F.lit("blank"))
               .when(F.size("_tok") != N_TOKENS, F.lit("token_count"))
               .when(~ints, F.lit("not_integer"))
               .when(~is_num, F.lit("not_number")))
    d = d.withColumn("reason", reason).withColumn("_ok", F.col("reason").isNull())
    typed = {
        "folder": folder_of(F.col("path")),
        "split": F.regexp_extract("path", READING_FILE, 2),
        "dataset": F.regexp_extract("path", READING_FILE, 3),
        "file_unit": F.when(F.col("_ok"), _integer(F.col("_tok")[0])),
        "cycle": F.when(F.col("_ok"), _integer(F.col("_tok")[1])),
    }
    for i, c in enumerate(READING_VALUES):
        t = F.col("_tok")[i + 2]
        typed[c] = F.when(F.col("_ok") & (F.lower(t) != F.lit("nan")), t.cast("double"))
    return d.withColumns(typed).drop("_tok")


def sensor_text(lines: DataFrame) -> DataFrame:
    """Good reading lines as typed rows."""
    return parse_reading_lines(lines).filter("_ok").select(*TEXT_COLUMNS)


def sensor_quarantine(lines: DataFrame) -> DataFrame:
    """Reading lines that did not parse, blank ones included, with a reason."""
    return parse_reading_lines(lines).filter(~F.col("_ok")).select("path", "line_no", "line", "reason")


def parse_truth_lines(lines: DataFrame) -> DataFrame:
    """Number the non-blank truth lines per file; ``_ok`` marks lines holding one integer.

    Positions count only non-blank lines, so file_unit k is the k-th of them.
    A truth file has one line per test unit; the numbering window runs per
    file.
    """
    d = lines.filter(F.col("path").rlike(TRUTH_FILE)).withColumn("_c", clean_line(F.col("line")))
    d = d.withColumn("_blank", _blank(F.col("line")))
    w = Window.partitionBy("path", "_blank").orderBy("line_no")
    d = d.withColumn("file_unit", F.when(~F.col("_blank"), F.row_number().over(w).cast("long")))
    ok = _integer(F.col("_c")).isNotNull()
    reason = F.when(F.col("_blank"), F.lit("blank")).when(~ok, F.lit("not_integer"))
    return d.withColumns({
        "reason": reason, "_ok": reason.isNull(),
        "folder": folder_of(F.col("path")),
        "dataset": F.regexp_extract("path", TRUTH_FILE, 2),
        "more": F.when(reason.isNull(), _integer(F.col("_c"))),
    }).drop("_c")


def truth_text(lines: DataFrame) -> DataFrame:
    return parse_truth_lines(lines).filter("_ok").select(*TRUTH_COLUMNS)


def truth_quarantine(lines: DataFrame) -> DataFrame:
    return parse_truth_lines(lines).filter(~F.col("_ok")).select("path", "line_no", "line", "reason")


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: kind, lines, lines that became rows, blank lines and the other bad lines."""
    r = parse_reading_lines(lines).select("path", F.lit("readings").alias("kind"), "_ok", "reason")
    t = parse_truth_lines(lines).select("path", F.lit("truth").alias("kind"), "_ok", "reason")
    return r.unionByName(t).groupBy("path", "kind").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("_ok").alias("n_good"),
        F.count_if(F.col("reason") == "blank").alias("n_blank"),
        F.count_if(~F.col("_ok") & (F.col("reason") != "blank")).alias("n_bad"))


def land_sensor_text(lines: DataFrame, out: str) -> dict[str, str]:
    """Write the typed readings (partitioned by dataset and split), the quarantine and file counts."""
    paths = {k: os.path.join(out, k) for k in ("readings", "quarantine", "file_report")}
    parsed = parse_reading_lines(lines)
    (parsed.filter("_ok").select(*TEXT_COLUMNS).write.mode("append")
           .partitionBy("dataset", "split").parquet(paths["readings"]))
    (parsed.filter(~F.col("_ok")).select("path", "line_no", "line", "reason")
           .write.mode("append").parquet(paths["quarantine"]))
    file_report(lines).write.mode("append").parquet(paths["file_report"])
    return paths


def land_truth_text(lines: DataFrame, out: str) -> dict[str, str]:
    """Write the truth rows (partitioned by dataset) and the quarantine of non-numeric lines."""
    paths = {k: os.path.join(out, k) for k in ("truth", "quarantine")}
    parsed = parse_truth_lines(lines)
    (parsed.filter("_ok").select(*TRUTH_COLUMNS).write.mode("append")
           .partitionBy("dataset").parquet(paths["truth"]))
    (parsed.filter(~F.col("_ok")).select("path", "line_no", "line", "reason")
           .write.mode("append").parquet(paths["quarantine"]))
    return paths
