"""statforge: statistics and tabular machine learning as Spark DataFrame jobs.

Sub-packages:

* ``functions`` -- column expressions (keyed random numbers, recodes, geometry).
* ``sources``   -- readers and writers (CSV, raw text lines, parquet tables).
* ``operators`` -- reusable DataFrame operators (descriptive statistics,
  ordering, sampling, nearest-value joins, inference, models, metrics).
* ``plans``     -- end-to-end jobs over named tables, one module per study.
* ``streaming`` -- Structured Streaming jobs for arriving survey deliveries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
