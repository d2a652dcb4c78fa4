"""Bronze, silver and gold processing of car-park access records on Apache Spark."""

__version__ = "0.2.0"
