"""spokewise: retail sales analytics for a chain of bicycle shops, built on Spark.

Raw landed tables flow through three layers:

* bronze - copies of the landed tables, appended by high-water mark or replaced daily;
* silver - typed, validated tables produced by declarative cleaning specs;
* gold   - sales marts and reports built from the silver tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
