"""Predefined plans: one function taking ``(spark, data_dir)`` for each report and job.

A report reads the star schema in ``data_dir``, either a warehouse or a directory of extracts. A plan
for a job that writes runs it in a new scratch warehouse, leaves ``data_dir`` unchanged and returns
what the job wrote. To persist the results, call the job directly with your own warehouse.
"""
