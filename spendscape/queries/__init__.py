"""Predefined queries over a directory of the card issuer's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
workspace under ``spark.checkpoint.dir``; call the job in ``spendscape.plans`` or
``spendscape.streaming`` to choose the location. "Usable" rows have a holder ID and all features
finite, and "stored" models are those in the directory's preset tables.
"""
