"""An exact edit-distance join that compares only strings sharing a deletion signature.

Two strings within distance d can be made equal by deleting up to d characters from each, so these
deletion variants serve as signatures. The next deletion can always be made at the first mismatch,
so variants are generated only at the few branch points where a string diverges from one on the
other side. This holds for any length, and a shared prefix or suffix does not make unrelated
strings collide.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    levenshtein,
    lit,
    overlay,
    substring,
    xxhash64,
)

from aftergale.functions.columns import explode_range
from aftergale.operators.joins import lookup_join
from aftergale.operators.tables import repartition_for_fanout, union_with_label
from aftergale.storage.scratch import stage

_SIDES = ("left", "right")


def similar_pairs(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Return all ``(left_text, right_text, distance)`` within Levenshtein distance ``max_distance``.

    Both inputs must have a single column, ``text``.
    """
    distance = levenshtein("left_text", "right_text", max_distance)
    pairs = candidate_pairs(left, right, max_distance).withColumn("distance", distance)
    return pairs.filter(col("distance") >= 0).distinct()


def candidate_pairs(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Return a ``(left_text, right_text)`` row for each signature that the two strings share."""
    texts = union_with_label("side", dict(zip(_SIDES, (left, right), strict=True)))
    variants = texts.withColumn("rest", col("text"))
    for _ in range(max_distance):
        variants = stage(variants.union(_delete_at_branch_points(variants)).distinct())
    left_signatures, right_signatures = (
        variants.filter(col("side") == side).select(
            col("text").alias(f"{side}_text"), "rest"
        )
        for side in _SIDES
    )
    return (
        lookup_join(left_signatures, right_signatures, ["rest"]).drop("rest").dropna()
    )


def _delete_at_branch_points(variants: DataFrame) -> DataFrame:
    """Generate variants by deleting one character after each branching prefix both sides share."""
    texts = repartition_for_fanout(variants.select("side", "rest").distinct(), "rest")
    prefixes = texts.withColumn("cut", explode_range(1, length("rest") + 1)).select(
        "side",
        "cut",
        xxhash64("rest").alias("rest_hash"),
        xxhash64(F.left("rest", col("cut") - 1)).alias("prefix"),
        substring("rest", col("cut"), 1).alias("next"),
    )
    varies = [
        F.min(expr) != F.max(expr) for expr in (col("side") == "left", xxhash64("next"))
    ]
    branch_points = (
        prefixes.groupBy("prefix")
        .agg((varies[0] & varies[1]).alias("forks"))
        .filter("forks")
    )
    deletion_positions = lookup_join(prefixes, stage(branch_points), ["prefix"]).filter(
        "forks"
    )
    joined = variants.withColumn("rest_hash", xxhash64("rest")).join(
        deletion_positions.select("side", "rest_hash", "cut").hint("merge"),
        ["side", "rest_hash"],
    )
    return joined.select(
        "side", "text", overlay("rest", lit(""), "cut", 1).alias("rest")
    )
