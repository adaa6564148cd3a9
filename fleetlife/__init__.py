"""fleetlife: predictive-maintenance analytics for engine fleets on Apache Spark.

Turns landed sensor readings into remaining-life labels, scaled rolling
features and fixed-length sequences; trains, tunes and evaluates failure
classifiers with Spark MLlib; scores every engine's latest state from a table
or a stream; analyses training runs; and prepares and classifies image tables.
"""

__version__ = "0.1.0"
