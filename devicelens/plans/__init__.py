"""Ready-made jobs over a folder of tables.

Every job is a function ``job(spark, root)`` that reads the tables below
``root`` and returns a DataFrame.  Jobs that write files (submissions, typed
tables, streaming tables) write below the shared ``spark.checkpoint.dir``
unless given an output folder.
"""
