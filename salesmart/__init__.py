"""salesmart: a PySpark analytics engine for wide retail sale records.

It loads CSV sale shards into a raw table, types the loose text values,
models a snowflake warehouse (seven dimensions and a sales fact) with
deterministic surrogate keys, audits the declared keys, and publishes
product, customer, time, store, supplier and quality marts with reports
on top. Every step is a function from DataFrames to DataFrames; the
caller owns the SparkSession and the storage locations.
"""

__version__ = "0.1.0"
