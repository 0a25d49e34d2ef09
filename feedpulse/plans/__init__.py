"""Named jobs. Each takes ``(spark, folder)``, reads the tables of ``folder``
(one Parquet dataset per table) and returns the job's result DataFrame with
the job's standard parameters; keyword arguments override them.

Where a job's result can be stated in SQL, the SQL sits next to the job as a
module constant named ``<JOB>_SQL``. It is written for an engine that sees
the tables as views under their own names, and the tests compare the two.
"""
