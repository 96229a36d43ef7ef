"""Reading MLlib vectors without densifying them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def vector_entries(vector: Column | str) -> Column:
    """The stored entries of a vector as ``array<struct<index:int, value:double>>``.

    Sparse vectors give only their stored entries, so a 10,000-wide feature
    vector of a ten-word headline stays ten entries long; dense vectors give
    every position.  Everything runs in the JVM.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    s = F.unwrap_udt(vector)  # type 0 is sparse, 1 is dense
    dense_idx = F.sequence(F.lit(0), F.greatest(F.size(s["values"]) - 1, F.lit(0)))
    idx = F.when(s["type"] == 0, s["indices"]).otherwise(
        F.when(F.size(s["values"]) > 0, dense_idx).otherwise(F.array().cast("array<int>")))
    return F.arrays_zip(idx.alias("index"), s["values"].alias("value"))
