"""Upload queries that read their inputs from a folder and need no persisted target table."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.uploads import sign_ups
from tillstone.sources.tables import MEMBER_UPLOAD, MEMBERS


def new_member_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign new sequential member IDs to uploaded sign-ups that have none."""
    return sign_ups.new_member_ids(
        MEMBER_UPLOAD.read(spark, folder), MEMBERS.read(spark, folder)
    )
