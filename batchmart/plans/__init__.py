"""Whole jobs over a folder of tables.

Every public job takes ``(spark, tables_dir)`` (plus keyword parameters with
defaults) and returns a DataFrame. Jobs that write tables do so under the
session's shared folder and return what they read back.
"""
