"""Jobs over the landed-file listing and the processing ledger of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allelix.operators import uploads
from allelix.sources.tables import Tables


def discover_uploads(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return uploads.discover_uploads(t.upload_files, t.upload_status)


def upload_current_status(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.current_status(Tables(spark, folder).upload_status)
