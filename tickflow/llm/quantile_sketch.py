"""A mergeable quantile sketch with logarithmic buckets, stored as ``(bucket, count)`` rows.

Based on Masson, Rim and Lee, "DDSketch" (2019). Merging sums counts, so a sketch does not depend
on how values are partitioned across tasks or runs. Its size is logarithmic in the value range.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch for each group. Values must be finite and non-negative; nulls are ignored."""
    bucket = when(
        col(value_col) > 0, ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    non_null = df.filter(col(value_col).isNotNull())
    return non_null.groupBy(
        *keys, bucket.otherwise(_ZERO_BUCKET).alias("bucket")
    ).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's sketches. The result equals a sketch of all the underlying values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per entry in ``probabilities``.

    Each quantile is the smallest value whose cumulative frequency reaches that probability.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = [
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
