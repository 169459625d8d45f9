"""lakepipe: a Spark-native data lake for paged JSON product feeds.

Pages of a JSON API are landed as JSON lines, conformed to a declared schema,
stored as partitioned Parquet, registered in the Spark catalog, published as
SQL reporting views and enriched with named entities.  Every step is a
DataFrame or Spark SQL job; nothing is collected to the driver except
metadata (schemas, partition names, stop pages, rule definitions).

Layout:
  sources/    readers of the raw tables (API responses, landing lines, files)
  functions/  column expressions (strict JSON parsing, URLs, redaction, paths)
  operators/  DataFrame -> DataFrame transformations
  plans/      whole jobs: ETL, ingest, registration, reporting, enrichment
  streaming/  Structured Streaming variants of the jobs
"""

__all__ = ["workspace", "schemas"]
