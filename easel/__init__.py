"""easel: a Spark-native ETL and query library for a growing landing folder of CSV exports.

The library turns a folder of painting-episode CSV files whose headers drift into a clean,
versioned Parquet table, keeps track of which files have been ingested, and answers the
questions a catalogue team asks of that table: the newest version of each painting, the best
feature matches, how versions changed, and how the ingest runs behaved.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming so that Catalyst
plans the work and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
