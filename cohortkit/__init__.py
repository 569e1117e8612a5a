"""cohortkit: dated event logs to labelled sparse feature vectors and evaluated models, on Spark.

The package is organised the way the data flows:

* ``sources``    -- reading the raw event/outcome tables, landing CSV lines, LibSVM text.
* ``functions``  -- column expressions shared by the jobs (date and number typing, hashing).
* ``operators``  -- DataFrame-in, DataFrame-out steps: typing, routing, cohort, index dates,
                    window features, vocabulary, vectors, scaling, models, ROC metrics, reports.
* ``plans``      -- the end-to-end jobs (build features, evaluate models, run a stage).
* ``streaming``  -- Structured Streaming versions of typing, outcome upserts, feature refresh
                    and landing-folder ingestion.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
