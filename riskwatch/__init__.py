"""riskwatch: fraud scoring of card payments on Spark.

The package loads daily transaction files, derives rolling customer and
terminal features, builds time-based train and test sets that allow for late
fraud labels, trains and evaluates a random forest, scores request streams
with a model that is refreshed daily, and reconciles requests with verdicts to
report agreement, latency and throughput.

Layout:

* ``functions``  column expressions (time arithmetic, JSON codecs, text)
* ``sources``    readers and writers of the tables and topics
* ``operators``  DataFrame to DataFrame building blocks
* ``plans``      jobs that read tables and return results, one per question
* ``streaming``  Structured Streaming queries over the request and verdict topics
"""

__version__ = "0.1.0"
