"""toxiscope: a Spark-native toxic-message classification toolkit.

The package prepares labelled text corpora, trains and evaluates a
TF-IDF + logistic-regression classifier with MLlib, publishes datasets as
Parquet catalog tables and scores JSON message streams with Structured
Streaming.  Every job is a DataFrame plan; nothing is collected to the
driver except bounded scalars and model parameters.

Layout:

* ``sources``   -- declared-schema readers, CSV import/export, catalog tables,
                   message topics.
* ``functions`` -- column expressions: labels, text checks, JSON messages,
                   token hashing.
* ``operators`` -- DataFrame-to-DataFrame building blocks (preparation,
                   features, metrics, messages, corpus-table maintenance).
* ``streaming`` -- Structured Streaming jobs (ingest, scoring, windowed
                   counts).
* ``plans``     -- end-to-end jobs taking ``(spark, root)`` where ``root`` is
                   the folder holding the source tables.
"""

__version__ = "0.1.0"
