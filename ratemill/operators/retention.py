"""Evaluate raw zone lifecycle rules against a listing of object versions. Nothing is deleted or moved."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, when

from ratemill.functions.dates import resolve_today, utc_date
from ratemill.operators.skew import OrderedGroups, lag_value

OBJECT_KEY = ["bucket_name", "object_key"]


@dataclass(frozen=True)
class Lifecycle:
    """Lifecycle rules for a key prefix: the ages in days at which versions transition to cool storage or expire."""

    prefix: str = "raw/"
    cool_current_after: int = 30
    cool_superseded_after: int = 90
    expire_after: int = 365


RAW_ZONE_LIFECYCLE = Lifecycle()


def retention_report(
    versions: DataFrame,
    today: date | None = None,
    rules: Lifecycle = RAW_ZONE_LIFECYCLE,
) -> DataFrame:
    """Add ``age_days`` and the ``action`` (keep, cool or expire) to every version that the rules cover.

    Age is measured from the modification time for current versions, and from ``noncurrent_since`` otherwise.
    Versions of unknown age are kept.
    """
    is_current = col("is_current")
    age = col("age_days")
    age_start = when(is_current, col("modified_at")).otherwise(col("noncurrent_since"))
    transition_days = when(is_current, rules.cool_current_after).otherwise(
        rules.cool_superseded_after
    )
    action = (
        when(age >= rules.expire_after, "expire")
        .when(age >= transition_days, "cool")
        .otherwise("keep")
    )
    return (
        versions.filter(col("object_key").startswith(rules.prefix))
        .withColumn("age_days", datediff(resolve_today(today), utc_date(age_start)))
        .withColumn("action", action)
    )


def storage_by_action(report: DataFrame) -> DataFrame:
    """Aggregate storage per bucket and action, including bytes in versions whose ETag matches the previous one."""
    history = OrderedGroups(report, OBJECT_KEY, ["modified_at", "version_id"])
    is_rewrite = col("etag") == col("before.etag")
    return (
        history.annotate(report, before=lag_value(struct("etag")))
        .groupBy(*OBJECT_KEY, "action")
        .agg(
            count("*").alias("versions"),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum(when(is_rewrite, col("size_bytes")).otherwise(0)).alias(
                "rewrite_bytes"
            ),
        )
        .groupBy("bucket_name", "action")
        .agg(
            F.sum("versions").alias("versions"),
            count("*").alias("objects"),
            F.sum("total_bytes").alias("total_bytes"),
            F.sum("rewrite_bytes").alias("rewrite_bytes"),
        )
    )
