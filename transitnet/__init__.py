"""transitnet: build a deduplicated road-link network from public-transit feeds with Spark.

The package is organised by kind of work:

* ``functions``  column expressions (projection, geometry, GTFS times, WKT)
* ``sources``    feed profile, CSV and parquet readers, the street line layer, sinks
* ``operators``  DataFrame-to-DataFrame steps of the network build and feed analytics
* ``plans``      the stage store and the end-to-end network builds
* ``streaming``  Structured Streaming ingestion of stop times and shape points
* ``jobs``       one callable per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
