"""tripmart: monthly raw trip files to an audited star schema, on Spark.

The package is organised by role:

- ``tripmart.functions``  column expressions (durations, calendar parts, keys, labels)
- ``tripmart.sources``    scans of raw, lookup and curated tables; sinks; landing; catalog
- ``tripmart.operators``  DataFrame-to-DataFrame steps: cleaning, dimensions, fact,
                          quality checks, audit and analytics over the star
- ``tripmart.plans``      jobs that read a folder of tables and run the steps end to end
- ``tripmart.streaming``  the staging job as a Structured Streaming query

Every operator is written with built-in Spark SQL expressions so that Catalyst can prune,
push down and code-generate the whole plan; no Python runs per row.
"""

__version__ = "0.1.0"
