"""Replacing a catalog table's contents in one step."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, table: str, root: str) -> str:
    """Write ``df`` to a new folder under ``root`` and point ``table`` at it.

    Readers resolve the table through the catalog, so they see the old
    contents until the single ``ALTER TABLE ... SET LOCATION`` and the new
    contents after it, never a half-written folder.  Earlier folders are left
    for the operator's retention policy.  Returns the new location.
    """
    spark = df.sparkSession
    location = os.path.join(root, table, f"v-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return location
