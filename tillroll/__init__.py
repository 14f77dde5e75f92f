"""Loyalty, delivery and weekly sales analytics on PySpark.

* ``functions``: column expressions for text parsing, timezone-naive timestamps and exact ratios.
* ``sources``: schema definitions, schema-validating readers and versioned tables.
* ``operators``: analyses implemented as DataFrame transformations.
* ``models``: analyses that fit models to the data.
* ``plans``: queries and batch jobs over a directory of raw tables.
* ``streaming``: jobs that update tables incrementally as files arrive.
"""

__version__ = "0.1.0"
