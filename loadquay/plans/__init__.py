"""Predefined pipelines over the standard tables in a data directory.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. A plan that runs a job gives it a
new dataset in the scratch directory and returns the job's output, so the data directory is never
modified. Plans that can be expressed in SQL have an equivalent query in ``sql/<plan>.sql``.
"""
