"""Vehicle-telemetry analytics on Spark.

Reads raw position and speed readings from files or a message topic, types
and cleans them, labels congestion, profiles fleets, fits and applies speed
and congestion models, and writes predictions as time-series points.  Every
job is a DataFrame plan; models are Spark ML stages or small fitted
parameter sets applied as JVM column expressions.
"""

__all__ = ["schema"]
