"""meteoflow: environmental monitoring pipelines as composable Spark DataFrame functions.

The package turns raw weather and air-quality API polls, drinking-water sample files and
archive listing pages into typed, deduplicated tables, and profiles, joins, ranks and exports
them. Every operator takes and returns DataFrames (or Columns), so it composes with
``DataFrame.transform`` and lets Catalyst plan the whole job.

Sub-packages:

- ``functions``: Column helpers (JSON paths, numbers, times, text, bands).
- ``sources``: table scans, raw-batch flattening, zipped CSV and HTML listing readers, the HTTP
  collector, and sinks.
- ``operators``: projections, deduplication, matching, joins, aggregations and profiles.
- ``plans``: end-to-end jobs that read a folder of tables and return a result DataFrame.
- ``streaming``: Structured Streaming versions of the load jobs.
"""

__version__ = "0.1.0"
