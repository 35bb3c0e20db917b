"""Named jobs: each reads a folder of landed tables and returns (or publishes) one result.

Every job function takes ``(spark, base_dir)`` and keyword parameters with the
deployment's defaults, and returns a lazy DataFrame.
"""
