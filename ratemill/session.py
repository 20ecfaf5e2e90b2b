"""SparkSession factory for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs reuse more generated classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "ratemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one on the cluster specified by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
