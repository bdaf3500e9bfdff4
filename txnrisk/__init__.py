"""Transaction risk analytics on Spark.

Merges differently shaped payment feeds into one clean transaction table,
derives calendar, distance and velocity features, rebalances and splits the
data reproducibly, trains and evaluates a fraud classifier, scores
transactions in batch or as streams, and produces alert queues, reports and
data audits. Every operator is a ``DataFrame -> DataFrame`` function so
Catalyst plans, prunes and distributes the whole job.
"""

__version__ = "0.1.0"
