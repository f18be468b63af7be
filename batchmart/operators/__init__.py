"""DataFrame operators of the booking load.

Each operator is a function from DataFrames to a DataFrame. None of them runs
an action; jobs in ``batchmart.plans`` decide when data is read or written.
"""
