"""Record linkage reports on matched and unmatched codes, ids and names across sources.

``outcome`` needs only the distinct ``adm2``, ``adm2_name`` and ``adm2_merge_key`` of the cleaned
deaths, so ``named_totals`` is the cheapest input to pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    size,
    split,
    trim,
)

from aftergale.functions.columns import ColumnOrName
from aftergale.functions.text import strip_prefix
from aftergale.operators.graph import connected_components
from aftergale.operators.joins import join_on_keys, lookup_join
from aftergale.operators.naming import Gazetteer
from aftergale.operators.sets import compare_keys, exclusive_keys
from aftergale.operators.similarity import similar_pairs
from aftergale.operators.tables import union_with_label, union_by_name
from aftergale.operators.temperature import SERIES, series_names
from aftergale.storage.scratch import stage
from aftergale.study import CODE, NAME, UNIT

OUTCOME_ONLY = "outcome_only"
EXPOSURE_ONLY = "exposure_only"
BOUNDARY_ONLY = "boundary_only"


def name_overlap(outcome: DataFrame, exposure: DataFrame) -> DataFrame:
    """Return each ``adm2_name`` in the death or wind data, before aliasing, with its ``side``."""
    return compare_keys(outcome, exposure, NAME, (OUTCOME_ONLY, EXPOSURE_ONLY))


def unmapped_names(
    outcome: DataFrame, boundaries: DataFrame, key: str = NAME
) -> DataFrame:
    """Return outcome names without a boundary and boundary names without outcomes."""
    return exclusive_keys(
        outcome.select(col(key).alias("name")),
        boundaries.select(col("shape_name").alias("name")),
        "name",
        (OUTCOME_ONLY, BOUNDARY_ONLY),
    )


def boundary_name_gaps(outcome: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return ``unmapped_names`` before and after aliasing, to show the effect of the aliases."""
    stages = {"before_aliases": NAME, "after_aliases": UNIT}
    return union_with_label(
        "stage",
        {
            name: unmapped_names(outcome, boundaries, key)
            for name, key in stages.items()
        },
    )


def alias_suggestions(
    outcome: DataFrame, boundaries: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match unmatched outcome and boundary names, ignoring case and surrounding spaces."""
    unmatched = stage(
        unmapped_names(outcome, boundaries, UNIT)
        .filter(isnotnull("name"))
        .withColumn("text", lower(trim("name")))
    )
    sources, targets = (
        unmatched.filter(col("side") == side).select("name", "text")
        for side in (OUTCOME_ONLY, BOUNDARY_ONLY)
    )
    return (
        similar_pairs(sources.select("text"), targets.select("text"), max_distance)
        .join(sources.toDF("from_name", "left_text"), "left_text")
        .join(targets.toDF("to_name", "right_text"), "right_text")
        .select("from_name", "to_name", "distance")
    )


def unit_crosswalk(
    outcome: DataFrame, boundaries: DataFrame, daily_temps: DataFrame, lookup_year: int
) -> DataFrame:
    """Map each merge key to its ids per source, with counts of the sources and ids sharing it."""
    sources = {
        "outcome": outcome.select(UNIT, "adm2").distinct(),
        "boundary": boundaries.select("shape_name", "shape_id"),
        "temperature": series_names(daily_temps, lookup_year).select(UNIT, SERIES),
    }
    links = union_with_label(
        "source",
        {name: df.toDF(UNIT, "source_id").dropna() for name, df in sources.items()},
    )
    id_counts = array(*(count_if(col("source") == name) for name in sources))
    counts = links.groupBy(UNIT).agg(id_counts.alias("ids"))
    return join_on_keys(links, counts, [UNIT]).select(
        UNIT,
        "source",
        "source_id",
        size(array_remove("ids", 0)).alias("source_count"),
        map_from_arrays(lit(list(sources)), "ids")[col("source")].alias("id_count"),
    )


def unit_link_groups(
    deaths: DataFrame,
    gazetteer: Gazetteer,
    boundaries: DataFrame,
    daily_temps: DataFrame,
) -> DataFrame:
    """Group linked codes, shapes, series and names into connected components.

    Each group's id is its smallest ``kind:value``.
    """
    codes = deaths.select("adm2").distinct().select(strip_prefix("adm2").alias(CODE))
    code_names = union_by_name(
        gazetteer.register.select(CODE, "name"),
        gazetteer.overrides.select(CODE, col("manual_name").alias("name")),
    ).distinct()
    edges = union_by_name(
        _build_name_edges(
            codes.join(code_names, CODE, "left"), _node_id("code", CODE), "name"
        ),
        _build_name_edges(boundaries, _node_id("shape", "shape_id"), "shape_name"),
        _build_name_edges(
            daily_temps.select(SERIES, "name_2").distinct(),
            _node_id("series", SERIES),
            "name_2",
        ),
        _build_name_edges(gazetteer.aliases, _node_id("name", "from_name"), "to_name"),
    )
    members = connected_components(edges)
    groups = members.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    parts = split("node", ":", 2)
    return lookup_join(members, groups, ["leader"]).select(
        parts[0].alias("kind"), parts[1].alias("value"), "group_id", "group_size"
    )


def _node_id(kind: str, value: ColumnOrName) -> Column:
    return concat(lit(f"{kind}:"), value)


def _build_name_edges(df: DataFrame, node: Column, name_col: str) -> DataFrame:
    """Build an edge from each node to its name, or a self-loop if the name is null."""
    target = coalesce(_node_id("name", name_col), node)
    return df.filter(isnotnull(node)).select(node.alias("src"), target.alias("dst"))
