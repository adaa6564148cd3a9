"""Column sets shared by every job on engine sensor data.

A reading is one engine (``unit_id``) at one operating cycle: three operating
settings and twenty-one sensor values.  The model works on a fixed, ordered
subset of those values plus trailing-window statistics of the sensors that
drift as an engine wears out.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Operating settings and sensors, in file order.
SETTINGS = ["setting1", "setting2", "setting3"]
SENSORS = [f"s{i}" for i in range(1, 22)]
READING_VALUES = SETTINGS + SENSORS

# The 25 scaled columns: the cycle counter copied as cycle_norm, then all values.
SCALED = ["cycle_norm"] + READING_VALUES

# Sensors that carry wear signal; they get rolling mean (MA) and deviation (STD).
ROLLED = ["s2", "s3", "s4", "s6", "s7", "s8", "s9", "s11", "s12", "s13", "s14",
          "s15", "s17", "s20", "s21"]

# The 18 base features: scaled cycle, two settings and the rolled sensors.
BASE = ["cycle_norm", "setting1", "setting2"] + ROLLED
MA_COLS = [f"MA{c}" for c in ROLLED]
STD_COLS = [f"STD{c}" for c in ROLLED]

# The 48 ordered model inputs.
MODEL_INPUTS = BASE + MA_COLS + STD_COLS

# Failure horizon in cycles (inclusive), rolling width, warm-up cut, sequence length.
HORIZON = 30
ROLL_WIDTH = 5
WARMUP_ROWS = 45
SEQUENCE_LENGTH = 50
VALIDATION_SHARE = 0.2
SEQUENCE_VALIDATION_SHARE = 0.1

READINGS_COLUMNS = (["unit_id", "cycle"] + READING_VALUES +
                    ["dataset", "split", "source_file", "recorded_at", "received_at"])

FEATURE_COLUMNS = ["dataset", "unit_id", "cycle", "RUL", "label1"] + MODEL_INPUTS

# Column order of a scoring request body (the unit id travels as "id").
REQUEST_COLUMNS = ["id", "cycle"] + READING_VALUES

READINGS_SCHEMA = T.StructType(
    [T.StructField("unit_id", T.LongType()), T.StructField("cycle", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in READING_VALUES]
    + [T.StructField("dataset", T.StringType()), T.StructField("split", T.StringType()),
       T.StructField("source_file", T.StringType()),
       T.StructField("recorded_at", T.TimestampType()),
       T.StructField("received_at", T.TimestampType())]
)

# An example linear failure model over MODEL_INPUTS, used when a job is run
# without fitted coefficients: it weighs the rolling means of the wear sensors
# that rise towards failure positively and those that fall negatively.
EXAMPLE_INTERCEPT = -6.0
EXAMPLE_WEIGHTS = (
    [2.0, 0.0, 0.0] + [0.0] * len(ROLLED)
    + [1.5, 1.5, 1.5, -1.5, -1.5, 1.5, 1.0, 1.5, -1.5, 1.5, 1.0, 1.5, 1.5, -1.5, -1.5]
    + [0.0] * len(ROLLED)
)
