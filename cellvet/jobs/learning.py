"""Jobs that learn from the data: draft rules, anomaly scores and failure forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.jobs.history import _observations
from cellvet.jobs.profiles import current_by_source
from cellvet.operators.suggest import anomaly_scores, forecast_failures, rule_accepts, suggest_rules


def rule_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draft whole-value pattern per field of every export, with the share it accepts."""
    cur = current_by_source(spark, data_dir)
    rules = suggest_rules(cur, coverage=0.95, max_alternatives=5)
    return rules.join(rule_accepts(cur, rules), ["source", "field"]).select(
        "source", "field", "pattern", "n_shapes", "n_rows", "level", F.col("accepted").alias("coverage")
    )


def value_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current value scored by how unusual its shape and length are for its field."""
    return anomaly_scores(current_by_source(spark, data_dir))


def failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each check's failure count forecast for its next audit run from saved history."""
    return forecast_failures(_observations(spark, data_dir))
