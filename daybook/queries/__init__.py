"""Expose each job as ``query(spark, folder) -> DataFrame`` over a folder of Parquet tables.

``folder`` may also be a nightly output folder or an ``Inputs`` object with custom settings.
Queries that publish write to a scratch output folder, so they act as dry runs of the jobs in
``daybook.plans``. Equivalent SQL statements, where the result can be expressed in SQL, are in ``sql/``.
"""
