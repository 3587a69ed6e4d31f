"""qalake: Spark-native bronze/silver/gold analytics for question-and-answer site data.

Raw API snapshots (bronze) are typed and deduplicated into silver tables, shaped into
gold facts and marts, published as typed serving tables and queried by ranking,
reconciliation, history, user, tag, graph and model jobs. Every transform is a lazy
DataFrame plan; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
