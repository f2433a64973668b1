"""Schema registry lookups.

The registry is a short table of registered schemas; jobs read the schemas
they need once, when the plan is built, exactly as a producer or consumer
fetches its schema at start-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_schema(registry: DataFrame) -> DataFrame:
    """Highest version of each subject: subject, schema_id, version, schema_json."""
    latest = F.max_by(F.struct("schema_id", "version", "schema_json"), F.col("version"))
    return (registry.groupBy("subject").agg(latest.alias("_l"))
            .select("subject", "_l.schema_id", "_l.version", "_l.schema_json"))


def schema_json(registry: DataFrame, schema_id: int) -> str:
    """Schema text registered under ``schema_id``."""
    rows = registry.where(F.col("schema_id") == schema_id).select("schema_json").take(2)
    if len(rows) != 1:
        raise LookupError(f"schema id {schema_id} is not registered exactly once")
    return rows[0]["schema_json"]


def subject_schemas(registry: DataFrame, subject: str) -> dict[int, str]:
    """All schemas registered under ``subject``, by id (a handful of versions)."""
    rows = (registry.where(F.col("subject") == subject)
            .select("schema_id", "schema_json").collect())
    return {r["schema_id"]: r["schema_json"] for r in rows}
