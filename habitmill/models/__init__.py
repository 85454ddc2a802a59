"""Models built on the features. Each is trained on Spark, saved, and reloaded for scoring."""
