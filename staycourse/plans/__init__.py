"""Batch jobs.

Every job is a function ``job(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
also write tables or models take an ``output_dir``, which defaults to a new folder under the
cluster's checkpoint directory. A ``*_sql`` module next to a job module provides portable
single-node reference SQL, which the tests compare the job results against.
"""
