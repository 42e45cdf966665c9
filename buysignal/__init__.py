"""Web-event analytics and online purchase prediction on Apache Spark.

The packages build on each other in this order:

- ``functions``: column expressions.
- ``sources``: tables, topics, the model store and scratch space.
- ``operators``: DataFrame transformations.
- ``jobs``: batch jobs that write tables and publish models.
- ``streaming``: Structured Streaming jobs.
- ``plans``: named queries that run all of the above over a directory of tables.
"""

__version__ = "0.1.0"
