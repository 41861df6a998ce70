"""civicflow: a Spark-native analytics engine for municipal service requests.

Raw request pages (Bronze) are cleaned into a typed, day-partitioned Silver
table; Gold tables aggregate Silver for district, agency, complaint, time and
geography reporting; serving queries filter finished Gold tables the way the
dashboard asks; audits and checks reconcile every stage.  A change feed keeps
request state current, in batch or as a Structured Streaming job.

Every operation is a DataFrame transformation: Catalyst plans the work and
Spark partitions it, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
