"""Jobs that keep persistent tables current: the result history and the contact verdicts.

Their tables live under the cluster's shared folder (``spark.checkpoint.dir``), one new folder
per job run, so that each run starts from an empty target as the job description requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.jobs.audits import CONTACT_NAMES, campaign_and_cells
from cellvet.operators.upserts import merge_result_history, upsert_verdicts
from cellvet.session import scratch_path
from cellvet.sources.cells import default_catalog

FIRST_LOAD_MS = 1775000000000


def history_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All result cells merged into an empty typed history table (observations only)."""
    root = scratch_path(spark, "history")
    return merge_result_history(spark, root, default_catalog(data_dir).cells(spark, "result_cells"))


def incremental_verdict_upsert(spark: SparkSession, data_dir: str, first_load_ms: int = FIRST_LOAD_MS) -> DataFrame:
    """Contact verdicts: a first load from cells up to ``first_load_ms``, then one merge of all cells."""
    camp, cells, _ = campaign_and_cells(spark, data_dir, CONTACT_NAMES)
    root = scratch_path(spark, "verdicts")
    upsert_verdicts(spark, root, cells.where(F.col("ts") <= first_load_ms), camp)
    return upsert_verdicts(spark, root, cells, camp)
