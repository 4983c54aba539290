"""courtlens: basketball defender-matchup analytics on Spark.

The package turns stored web pages, raw head-to-head tables and scraper logs
into season rosters, per-defender matchup files and a season profile for each
defender (possessions guarded, opponent usage, opponent size, height-band mix
and percentile ranks).  Every job is a DataFrame plan, so any number of
seasons runs as one distributed job.

Layout:

* ``functions``  Column expressions and reusable distributed helpers.
* ``sources``    Table readers, CSV layers, sinks and the HTML table reader.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      Whole queries that take ``(spark, root)`` and return a DataFrame.
* ``streaming``  Structured Streaming jobs.
"""

__version__ = "0.1.0"
