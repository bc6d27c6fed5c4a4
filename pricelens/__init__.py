"""pricelens: cross-market consumer-electronics listing analytics on Spark.

The package cleans, classifies, matches and reports on product listings collected
from a marketplace feed and a shopping-search feed in two markets (Saudi Arabia and
the United States). Every step is a DataFrame transformation built from native Spark
expressions, so the same code runs on a laptop and on a large cluster.

Layout:

* ``functions``  column expressions (price parsing, title rules, similarity)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, matching, upsert...)
* ``sources``    readers and writers for tables, JSON, CSV and layered storage
* ``plans``      end-to-end jobs over the listing tables
* ``streaming``  Structured Streaming versions of the ingest and upsert jobs
"""

__version__ = "0.1.0"
