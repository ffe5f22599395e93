"""cragline: Spark jobs over a climbing site's route, gear-review and forum exports.

The package turns flat exports into related tables with deterministic ids,
loads and stores them, and answers analytical questions about them. Every job
is a function that takes DataFrames (or a SparkSession and paths) and returns a
DataFrame built from Spark's own operators, so the same code runs locally and
on a cluster.

Subpackages:

* ``sources``   -- reading and writing the exports and clean tables (Parquet,
  CSV, JDBC) with declared schemas and commit markers.
* ``operators`` -- reusable DataFrame building blocks: dense ids, first-row
  selection, duplicate grouping, connected components, spatial pairing,
  MinHash similarity.
* ``functions`` -- column expressions: grade parsing, date text parsing,
  word and shingle extraction.
* ``plans``     -- the jobs themselves: normalization, browse views,
  analyses, account handling, loads and data-quality reports.
* ``streaming`` -- Structured Streaming versions of the loads and counters.
"""

__version__ = "0.1.0"
