"""tessera: data preparation and applied machine learning on large tables, as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared-schema readers for the raw tables and file formats, and sinks.
* ``functions`` - column expressions (hash splits, date parsing, text cleaning, price ratios).
* ``operators`` - reusable DataFrame-to-DataFrame operators (windows, aggregates, joins,
  similarity, features, metrics, models, genotypes, text, decisions, tensors, anomalies).
* ``plans``     - end-to-end jobs over the raw tables of a data folder, one function per job.
* ``streaming`` - incremental jobs that stay exact across micro-batches and restarts.
"""

__version__ = "0.1.0"
