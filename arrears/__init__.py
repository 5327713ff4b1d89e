"""arrears: debt-collection analytics on Spark.

Composable DataFrame operators (``functions``, ``operators``), typed table
readers and file sinks (``sources``), end-to-end daily jobs (``plans``) and
stateful stream jobs (``streaming``). Every job takes an explicit run date
and never reads the clock.
"""

__version__ = "0.1.0"
