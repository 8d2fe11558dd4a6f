"""Tests for GeoJSON boundary ingestion, using Python's json module as the reference."""

import json

import pyarrow.parquet as pq

from aftergale.plans.ingest import ingest_boundaries
from aftergale.queries.ingest import boundary_geojson_ingest
from aftergale.sources.files import read_files
from tests.support.compare import assert_rows, rows_of, read_csv_rows

RING = [[0, 0], [1.5, -1e-7], [0, 1], [0, 0]]
FEATURES = [
    {
        "geometry": {
            "coordinates": [RING, RING],
            "bbox": [0, 0, 2, 2],
            "type": "Polygon",
        },
        "properties": {"shapeID": "007", "shapeName": 'Peña "Alta"\n', "extra": [1]},
    },
    {
        "properties": {"shapeID": "B"},
        "geometry": {"type": "MultiPolygon", "coordinates": [[RING]]},
    },
    {"properties": None, "geometry": None},
    {"properties": None, "geometry": None},
    {"properties": [], "geometry": {"type": "Polygon", "coordinates": []}},
]


def read_reference_features(file_name, content):
    try:
        features = json.loads(content)["features"]
    except ValueError:
        return
    for position, feature in enumerate(features, 1):
        properties = feature["properties"] or {}
        geometry = feature["geometry"]
        geom_type = num_points = None
        if geometry:
            geom_type = geometry["type"]
            polygons = (
                [geometry["coordinates"]]
                if geom_type == "Polygon"
                else geometry["coordinates"]
            )
            num_points = sum(len(ring) for polygon in polygons for ring in polygon)
        id_and_name = properties.get("shapeID"), properties.get("shapeName")
        yield file_name, position, *id_and_name, geom_type, num_points, geometry


def collect_with_parsed_geometry(features_df):
    return [
        (*row[:-1], row[-1] and json.loads(row[-1])) for row in rows_of(features_df)
    ]


def test_ingestion_matches_reference_parser(spark, medium_dir):
    files = rows_of(pq.read_table(f"{medium_dir}/boundary_files.parquet"))
    expected = [feature for file in files for feature in read_reference_features(*file)]
    assert_rows(
        collect_with_parsed_geometry(boundary_geojson_ingest(spark, medium_dir)),
        expected,
    )


def test_skips_and_reports_malformed_files(spark, tmp_path, results):
    valid_json = json.dumps(
        {"features": FEATURES, "type": "FeatureCollection"}, indent=1
    )
    # These files are deliberately malformed.
    malformed = {
        "no last brace": valid_json[:-1],
        "cut after features": valid_json[: valid_json.rindex(",")],
        "cut in the middle": valid_json[:200],
        "extra brace": valid_json + "}",
        "trailing text": valid_json + " more",
        "trailing member": valid_json + ', "more": 1',
        "single quotes": "{'features': []}",
        "no features": '{"type": "Feature"}',
        "no list": '{"features": {"a": 1}}',
        "list of documents": f"[{valid_json}]",
    }
    input_dir = tmp_path / "shapes"
    input_dir.mkdir()
    for name, content in {
        "whole": valid_json,
        "empty": '{"features": []}',
        **malformed,
    }.items():
        (input_dir / name).write_text(content)

    features_df = ingest_boundaries(read_files(spark, str(input_dir)), results).drop(
        "file_name"
    )
    assert_rows(
        collect_with_parsed_geometry(features_df),
        [row[1:] for row in read_reference_features("", valid_json)],
    )
    reported = read_csv_rows(results.path("checks/unreadable_boundary_files"))
    assert {row["file_name"].rpartition("/")[2] for row in reported} == set(malformed)
