"""Cluster bootstrap of the crude rate ratio, resampling by unit."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    log,
    percentile,
    stddev_samp,
    when,
    xxhash64,
)

from aftergale.functions.columns import explode_range
from aftergale.functions.rates import rate_ratio
from aftergale.operators.excess import CONTRAST_COLUMNS, window_contrast
from aftergale.operators.exposure import window_label
from aftergale.operators.panels import exposed_within
from aftergale.operators.tables import repartition_for_fanout, literal_table
from aftergale.study import UNIT, WINDOW_SPANS

RESAMPLES = 500

_ORIGINAL_SAMPLE_ID = 0
# The probability of drawing a unit more than this many times is below 1e-10.
_MAX_DRAWS = 12
# Round off floating-point differences from summation order so that reruns match exactly.
_DECIMALS = 12


def rate_ratio_bootstrap(
    panel: DataFrame, num_resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Estimate the rate ratio, its log-scale standard error and 95% CI per exposure window.

    Uses the Poisson bootstrap. Each draw count is derived from a hash of the seed, unit and
    resample, so units need no coordination and draws are deterministic across reruns and retries.
    """
    contrasts = [window_contrast(span, exposed_within(span)) for span in WINDOW_SPANS]
    units_df = panel.groupBy(UNIT).agg(array(*contrasts).alias("contrasts"))
    is_original = col("resample") == _ORIGINAL_SAMPLE_ID
    draws = when(is_original, 1).otherwise(
        _poisson_sample(xxhash64(lit(seed), UNIT, "resample"))
    )
    ratios_df = (
        repartition_for_fanout(units_df, UNIT)
        .withColumn("resample", explode_range(_ORIGINAL_SAMPLE_ID, num_resamples))
        .withColumn("draws", draws)
        .select("resample", "draws", inline("contrasts"))
        .groupBy("exposure_window", "resample")
        .agg(
            F.sum("draws").alias("units"),
            rate_ratio(
                *(F.sum(col(name) * col("draws")) for name in CONTRAST_COLUMNS)
            ).alias("ratio"),
        )
    )
    resampled_ratio = when(~is_original & (col("ratio") > 0), col("ratio"))
    has_enough_resamples = F.count(resampled_ratio) > 1
    summary_df = ratios_df.groupBy("exposure_window").agg(
        F.max(when(is_original, col("units"))).alias("unit_count"),
        F.max(when(is_original, col("ratio"))).alias("rate_ratio"),
        F.round(stddev_samp(log(resampled_ratio)), _DECIMALS).alias("log_se"),
        when(has_enough_resamples, percentile(resampled_ratio, 0.025)).alias("ci_low"),
        when(has_enough_resamples, percentile(resampled_ratio, 0.975)).alias("ci_high"),
    )
    labels = [(window_label(span),) for span in WINDOW_SPANS]
    windows_df = literal_table(panel.sparkSession, labels, "exposure_window string")
    return windows_df.join(summary_df, "exposure_window", "left").fillna(
        0, ["unit_count"]
    )


def _poisson_sample(random_bits: Column) -> Column:
    """Convert 64 random bits to a Poisson(1) count by inverse transform sampling."""
    uniform = random_bits / 2.0**64 + 0.5
    cdf = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(_MAX_DRAWS)))
    count = lit(_MAX_DRAWS)
    for draws in reversed(range(_MAX_DRAWS)):
        count = when(uniform < cdf[draws], draws).otherwise(count)
    return count
