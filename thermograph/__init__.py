"""Equipment temperature telemetry analytics on Apache Spark.

The package validates raw reading feeds, keeps the equipment registry and the
reading history, detects threshold breaches and rapid heating, throttles
alerts per machine, scores equipment health and produces fleet overviews,
trends and reports.  Everything is expressed as DataFrame transformations so
that Catalyst plans it and the work spreads over a cluster.

Layout:

* ``sources``    readers with fixed schemas and JSON body extraction
* ``functions``  Column builders for the thermal and validation rules
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      runnable jobs that read tables by path and return results
* ``streaming``  Structured Streaming forms of ingest, detection and alerts
"""

__version__ = "0.1.0"
