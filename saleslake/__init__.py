"""saleslake: a retail sales analytics flow on Apache Spark.

Landed transactions become Bronze, Silver and Gold tables; quality checks
and reporting analyses run over them as DataFrame operations, with exact
decimal arithmetic for money.
"""

__version__ = "0.1.0"
