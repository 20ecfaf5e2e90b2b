"""Models trained on rates and provider calls. Row-level work runs in Spark; only small aggregates are collected."""
