"""sensorlake: Spark-native telemetry, data-quality, warehouse and stream analytics.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
end-to-end jobs over named tables (``plans``) and Structured Streaming jobs
(``streaming``).  Every job reads its input tables from a folder passed in by
the caller and returns a lazy DataFrame; nothing fact-sized is collected on the
driver.
"""

__all__ = ["session", "tables"]
