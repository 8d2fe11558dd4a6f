"""Read GeoJSON feature collections, keeping each geometry as a JSON string."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    ltrim,
    posexplode,
    posexplode_outer,
    size,
    try_element_at,
    when,
)

from aftergale.functions.geometry import geometry_type, count_points
from aftergale.operators.joins import lookup_join
from aftergale.sources.blocks import (
    BLOCK_KEYS,
    preceding_blocks_window,
    is_large_file,
    sum_preceding_blocks,
)
from aftergale.sources.files import DecodedFiles, Materialiser, Paths, read_files
from aftergale.sources.json_splits import (
    RESUMED,
    SEPARATOR,
    UNFINISHED,
    split_documents,
)
from aftergale.sources.schemas import BOUNDARY_PROPERTIES
from aftergale.storage.scratch import stage

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_geojson(
    files_df: DataFrame, properties: Mapping[str, str] = BOUNDARY_PROPERTIES
) -> DataFrame:
    """Return one row per feature from every readable file.

    ``properties`` maps each output string column to its source feature property.
    """
    features_df = _parse(files_df, properties).select(
        "file_name", posexplode("features")
    )
    return _select_feature_columns(features_df, properties)


def ingest_geojson(
    files_df: DataFrame,
    properties: Mapping[str, str] = BOUNDARY_PROPERTIES,
    keep: Materialiser = stage,
) -> DecodedFiles:
    """Return the ``scan_geojson`` records and a status per file, parsing each file only once."""
    return _build_decoded_files(
        _parse_whole_files(files_df, properties), properties, keep
    )


def read_geojson(
    spark: SparkSession,
    paths: Paths,
    properties: Mapping[str, str] = BOUNDARY_PROPERTIES,
    keep: Materialiser = stage,
) -> DecodedFiles:
    """Like ``ingest_geojson``, but read files of any size from directories or globs.

    Files larger than ``spark.sql.files.maxPartitionBytes`` are split at feature boundaries and
    parsed in parallel, which does not affect the result.
    """
    splits_df = _parse_whole_files(
        read_files(spark, paths, ~is_large_file(spark)), properties
    )
    input_paths = paths if isinstance(paths, str) else list(paths)
    fragments_df = spark.read.text(
        input_paths, lineSep=SEPARATOR, recursiveFileLookup=True
    )
    large_files_df = fragments_df.filter(is_large_file(spark))
    if not large_files_df.isEmpty():
        splits_df = splits_df.unionByName(
            _parse_split_files(large_files_df, properties)
        )
    return _build_decoded_files(splits_df, properties, keep)


def _parse_whole_files(files_df: DataFrame, properties: Mapping[str, str]) -> DataFrame:
    """Parse each file as a single split, with ``is_first`` set and a feature offset (``before``) of 0."""
    parsed_df = _parse(files_df, properties).select("file_name", "features")
    return parsed_df.withColumns({"is_first": lit(True), "before": lit(0)})


def _parse_split_files(
    fragments_df: DataFrame, properties: Mapping[str, str]
) -> DataFrame:
    """Parse the ``features`` of each file split. They are null if the file is malformed."""
    splits_df = stage(_parse(split_documents(fragments_df), properties))

    def is_unfinished(array_column: str) -> Column:
        return isnotnull(try_element_at(array_column, lit(-1))[UNFINISHED])

    # Other top-level arrays are split too, so determine which array each split continues.
    ends_in_features = when(~is_unfinished(RESUMED), is_unfinished("features"))
    resumes_features = last(ends_in_features, ignorenulls=True).over(
        preceding_blocks_window()
    )
    feature_count, resumed_count = (
        array_size(column) - is_unfinished(column).cast("int")
        for column in ("features", RESUMED)
    )
    file_window = Window.partitionBy("file_name")
    feature_array_count = count_if(isnotnull("features")).over(file_window)
    sizes_df = splits_df.select(
        *BLOCK_KEYS,
        coalesce(feature_count, when(resumes_features, resumed_count), lit(0)).alias(
            "size"
        ),
        (bool_and("complete").over(file_window) & (feature_array_count == 1)).alias(
            "readable"
        ),
    )
    offsets_df = stage(sizes_df.withColumn("before", sum_preceding_blocks(col("size"))))
    features = F.slice(coalesce("features", RESUMED, array()), 1, col("size"))
    return lookup_join(splits_df, offsets_df, BLOCK_KEYS).select(
        "file_name",
        when(col("readable"), features).alias("features"),
        "is_first",
        "before",
    )


def _build_decoded_files(
    splits_df: DataFrame, properties: Mapping[str, str], keep: Materialiser
) -> DecodedFiles:
    # Prepend a null placeholder feature; in a file's first split, it becomes the status row.
    exploded_df = splits_df.select(
        "*", posexplode_outer(array_insert("features", 1, lit(None)))
    )
    filtered_df = exploded_df.filter(col("is_first") | (col("pos") > 0))
    position = col("feature_position")
    error_message = when(
        isnull(position), "it is not one JSON document with a list of features"
    )
    decoded_df = _select_feature_columns(
        filtered_df.withColumn("pos", col("before") + col("pos") - 1), properties
    )
    records_df, statuses_df = DecodedFiles.split(
        decoded_df.withColumn("problem", error_message), position > 0, keep
    )
    return DecodedFiles(
        records_df.drop("problem"), statuses_df.select("file_name", "problem")
    )


def _select_feature_columns(
    features_df: DataFrame, properties: Mapping[str, str]
) -> DataFrame:
    """Select the output columns from each exploded feature (``col``) and its index in the file (``pos``)."""
    geometry = col("col.geometry")
    return features_df.select(
        "file_name",
        (col("pos") + 1).cast("bigint").alias("feature_position"),
        *(
            col("col.properties")[name].alias(column)
            for column, name in properties.items()
        ),
        geometry_type(geometry).alias("geometry_type"),
        count_points(geometry).alias("point_count"),
        geometry,
    )


def _parse(files_df: DataFrame, properties: Mapping[str, str]) -> DataFrame:
    """Parse ``content`` into a ``complete`` flag and, if valid, its ``features`` and ``RESUMED`` arrays.

    The parser accepts a valid prefix of a malformed document, so the content is wrapped in an object
    with a trailing sentinel field that is only reached if everything before it is well formed.
    """
    content = ltrim(col("content").cast("string"), lit("\ufeff"))
    wrapped = concat(lit('{"documents":['), content, lit('],"complete":true}'))
    property_fields = ", ".join(f"`{name}`: string" for name in properties.values())
    feature_schema = f"struct<properties: struct<{property_fields}>, geometry: string, {UNFINISHED}: boolean>"
    collection_schema = (
        f"struct<features: array<{feature_schema}>, {RESUMED}: array<{feature_schema}>>"
    )
    wrapper = from_json(
        wrapped,
        f"documents array<{collection_schema}>, complete boolean",
        _STRICT_JSON_OPTIONS,
    )
    metadata_columns = files_df.drop("content").columns
    # Unpack with a generator so the optimiser does not re-parse the JSON for each reference below.
    parsed_df = files_df.select(*metadata_columns, inline(array(wrapper)))
    is_valid = coalesce(col("complete") & (size("documents") == 1), lit(False))
    document = when(is_valid, col("documents")[0])
    array_columns = (document[name].alias(name) for name in ("features", RESUMED))
    return parsed_df.select(
        *metadata_columns, is_valid.alias("complete"), *array_columns
    )
