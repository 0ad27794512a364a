"""devicelens: device demographics analytics on Spark.

Turns device, event and app-usage tables into per-device features and class
probabilities (the likelihood that a device belongs to each demographic group).

Subpackages:
    sources    typed table reads, CSV reads and writes, prediction sinks
    functions  column expressions shared by the operators
    operators  relational building blocks (ordered dedup, rollups, ranks, profiles)
    ml         encoders, selectors and classifiers as pyspark.ml stages
    plans      ready-made jobs over a folder of tables, one function per job
    streaming  incremental and streaming versions of the rollups
"""

__version__ = "0.1.0"
