"""quayside: land, profile, conform and integrity-check CSV exports with Spark.

The library turns folders of messy CSV exports into typed, validated tables:

* ``sources``   read landing tables, split raw CSV lines into records and fields,
                export and re-read CSV folders.
* ``functions`` column expressions: trim-to-null, safe money and date casts,
                identifier sanitising.
* ``operators`` table-level reports: profiles, widths, key and length checks,
                orphan detection, conforming a landing table to its spec.
* ``plans``     whole jobs: typed loads, folder ingest, full refresh with
                validation before publishing, the cleaning/export job.
* ``streaming`` the same ingest and returns load as restartable streams.

Everything is expressed with the DataFrame API so Catalyst can prune, push
down and plan the work; reports are DataFrames, never printed text.
"""

__version__ = "0.1.0"
