"""marketframe: equity-market analytics as composable Spark DataFrame jobs.

Raw inputs (bar feeds, fetched API payloads, fetched web pages, symbol
lists, watchlists) become clean tables, growth and trend features,
returns, quantile bins, ticker correlations and Bayesian change points,
computed for every ticker at once.

Subpackages:

* ``functions``  - column expressions shared by the jobs (no Spark actions).
* ``sources``    - table reading, payload and page parsing, and the stored
  table layout used for appends, upserts and replacements.
* ``operators``  - DataFrame -> DataFrame transformations.
* ``plans``      - end-to-end jobs over a folder of input tables.
* ``streaming``  - Structured Streaming ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
