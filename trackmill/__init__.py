"""Load, clean, publish and analyse a music catalogue on Apache Spark."""
