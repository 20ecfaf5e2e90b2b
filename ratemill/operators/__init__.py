"""Transformations from DataFrames to DataFrames.

Reading input and storing results are left to the callers. An operator that needs an intermediate result more
than once keeps it in the cluster's shared folder, and so starts work when it is called.
"""
