"""ratebook: exchange-rate and hosting-billing analytics on Apache Spark.

The package is organised by layer:

* ``ratebook.functions`` - column expressions (exact decimal rounding, day-first
  date parsing, text normalisation).
* ``ratebook.operators`` - reusable DataFrame operators (nearest-date join,
  constraint checks, key-frequency join sizing, heavy hitters, first-row marks).
* ``ratebook.sources`` - declared schemas, typed table reads, CSV loading and an
  atomic versioned table store.
* ``ratebook.plans`` - the exchange-rate and billing jobs themselves.
* ``ratebook.streaming`` - Structured Streaming variants of the ingest, lookup,
  conversion and labelling jobs.
* ``ratebook.catalog`` - named jobs that read a folder of tables and return the
  result DataFrame.
"""

__version__ = "0.1.0"
