"""End-to-end collection jobs.

Each job is ``name(spark, source, as_of=None, ...) -> DataFrame``: ``source``
is the folder holding the tables (or a ``Tables``), ``as_of`` the run date.
Jobs return lazy DataFrames; ``publish_*`` helpers write their files.
"""
