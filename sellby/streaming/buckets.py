"""Hash bucketing for per-listing streaming tables, so a small micro-batch touches only a few partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellby.keys import LISTING_KEY

BUCKET_COLUMN = "bucket"
# The partition layout of stored tables depends on this value. Changing it requires a new output directory.
LISTING_BUCKETS = 64


def with_bucket(df: DataFrame) -> DataFrame:
    """Add a bucket column computed from the hash of the listing key."""
    return df.withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(*LISTING_KEY), F.lit(LISTING_BUCKETS))
    )
