"""martkit: a Spark-native job-postings warehouse.

Loads raw company, skill, posting and posting-to-skill tables into a star
schema, builds three marts on top of it (a denormalized posting table, a
monthly skill-demand mart and a scored opportunity snapshot), keeps them
current from a posting change feed (batch or streaming), and answers the
analyst questions asked of the marts.

Layout:

- ``schemas``      column lists and keys of every table
- ``sources``      raw-table readers, CSV load, the table store (sinks)
- ``functions``    column expressions (month buckets, flags, tiers, names)
- ``operators``    generic DataFrame operators (nesting, exact quantiles,
                   key checks, merge, change feed, graph, similarity, models)
- ``plans``        the warehouse and mart builders and analyst queries
- ``streaming``    Structured Streaming maintenance of the marts
- ``jobs``         one entry point per job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
