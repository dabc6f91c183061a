"""stridelake: fitness-activity ingestion and analytics on Apache Spark.

The package turns the traffic of a paginated fitness REST API (profiles,
activity listings, activity details and sensor series) into layered tables
and reports, written entirely with the PySpark DataFrame, SQL and Structured
Streaming APIs.

Layout:

* ``functions``  column expressions (JSON kinds, ISO instants, quota headers,
  geodesy, landing paths) shared by every job;
* ``sources``    readers for Parquet tables and the JSON landing area;
* ``sinks``      JSON Lines landing, per-id keyed files and safe table swaps;
* ``operators``  reusable relational building blocks (current versions,
  response-log replay, the listing walk, per-series array metrics, REST fetch);
* ``plans``      the jobs themselves, one function per report or table;
* ``streaming``  incremental versions of loads and monitors.
"""

__version__ = "0.1.0"
