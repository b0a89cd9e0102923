"""clickguard: spam detection for user-item visit records on Apache Spark.

The package reads labelled visit records and raw CSV messages, prepares
their 75-number feature vectors, trains dense neural classifiers across
Spark partitions, evaluates them with distributed metrics, keeps fitted
models in an append-only registry and scores batch tables and streams.

Sub-packages:

* ``sources``   - table readers, CSV record decoding, topic/folder transport.
* ``functions`` - column expressions (feature parsing, CSV fields, splits).
* ``operators`` - DataFrame operators: preparation, metrics, scoring,
  training, the model registry.
* ``streaming`` - Structured Streaming scoring jobs.
* ``plans``     - ready-made jobs over the visit tables, each taking
  ``(spark, data_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
