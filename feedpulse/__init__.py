"""feedpulse: product metrics for a news feed and a messenger, on Spark.

Every operator takes and returns DataFrames. The package is split into

* ``sources``   - table schemas, readers, ingestion and table writers;
* ``functions`` - column expressions (ratios, rounding, hashing, p-values);
* ``operators`` - metrics, cubes, experiment tests, resampling, forecasting,
  impact estimation and alerting, each a DataFrame-to-DataFrame step;
* ``streaming`` - Structured Streaming jobs built on the same operators;
* ``plans``     - named jobs that bind the tables of a data folder to the
  operators with their standard parameters.
"""

from feedpulse.session import get_session, scratch_dir

__all__ = ["get_session", "scratch_dir"]
