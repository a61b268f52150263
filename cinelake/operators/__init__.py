"""DataFrame operators: each takes DataFrames and returns a DataFrame, and does no I/O.

The same operator serves a batch table and a stream wherever Spark allows it.
"""
