"""Hash buckets that tables are partitioned by, so a run can rewrite a part of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET = "bucket"


def bucket_of(key: str | Column, buckets: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")
