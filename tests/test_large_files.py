"""Tests that reading a file in multiple input splits matches reading it in a single task."""

import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from aftergale.sources.csv_tables import scan_csv
from aftergale.sources.files import read_files
from aftergale.sources.geojson import ingest_geojson, read_geojson
from aftergale.sources.json_splits import SEPARATOR, split_documents
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import settings

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "4k"}
# Synthetic fields, including some that resemble record boundaries or contain a stray quote.
CSV_FIELD_SAMPLES = [
    "plain",
    "",
    "NA",
    '5" nail',
    '"a,b"',
    '"two\nlines"',
    '"\n\n"',
    '"""\n"",x"',
    '"é\n,"',
]


def make_csv_text(seed: int, num_rows: int) -> str:
    rng = random.Random(seed)
    records = [
        ",".join([str(n), *rng.choices(CSV_FIELD_SAMPLES, k=rng.randint(1, 3))])
        for n in range(num_rows)
    ]
    records[num_rows // 2] = 'long,"' + "no, border\n" * num_rows * 2 + '",after\n'
    return "\n".join(["id,first,second", *records])


def test_split_csv_read_preserves_quoted_newlines(spark, tmp_path):
    files = {
        "batch=1/unix.csv": make_csv_text(1, 700) + "\n",
        "batch=2/windows +1.csv": "﻿" + make_csv_text(2, 400).replace("\n", "\r\n"),
        "batch=2/small.csv": make_csv_text(3, 5),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    unsplit_df = scan_csv(spark, str(tmp_path))
    expected = rows_of(unsplit_df)
    with settings(spark, SMALL_SPLITS_CONF):
        split_df = scan_csv(spark, str(tmp_path), unsplit_df.schema)
        actual = rows_of(split_df.withColumn("task", spark_partition_id()))
    assert len(expected) == 1105
    assert_rows([row[:-1] for row in actual], expected)
    assert len({row[-1] for row in actual}) > 6


def test_split_csv_read_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n" + "1,2\n" * 1100)
    (tmp_path / "b.csv").write_text("y,x\n" + "2,1\n" * 1100)
    with settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        Exception, match="another header"
    ):
        scan_csv(spark, str(tmp_path)).collect()


def make_feature_collection(num_features: int) -> dict:
    rng = random.Random(num_features)
    # Synthetic names that resemble the JSON delimiter between two features.
    names = ['},{"', "\\", '\\"]}', "é{{[", None]

    def make_feature(index: int) -> dict:
        ring = [[index, step] for step in range(900 if index == 7 else 4)]
        properties = {
            "shapeID": str(index),
            "shapeName": rng.choice(names),
            "x": [{}, {}],
        }
        geometry = {"type": "Polygon", "coordinates": [ring]} if index % 9 else None
        return {"type": "Feature", "properties": properties, "geometry": geometry}

    non_features = [{"properties": {"shapeID": "not a feature"}}] * 120
    return {
        "sources": non_features,
        "features": [*map(make_feature, range(num_features))],
        "notes": non_features,
    }


def test_split_geojson_read_preserves_feature_positions_and_detects_corruption(
    spark, tmp_path
):
    compact_json = json.dumps(
        make_feature_collection(90), separators=(",", ":"), ensure_ascii=False
    )
    files = {
        "one line +1.json": "﻿" + compact_json,
        "many lines.json": json.dumps(make_feature_collection(20), indent=0) + "\n",
        "small.json": json.dumps({"features": make_feature_collection(3)["features"]}),
        "no features.json": json.dumps(make_feature_collection(0)),
        # Deliberately malformed files.
        "cut off.json": compact_json[:9000],
        "garbled.json": compact_json.replace('"shapeID":"60"', '"shapeID":sixty'),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    expected = [*map(rows_of, ingest_geojson(read_files(spark, str(tmp_path))))]
    with settings(spark, SMALL_SPLITS_CONF):
        actual = read_geojson(spark, str(tmp_path))
        fragments = spark.read.text(str(tmp_path / "one*"), lineSep=SEPARATOR)
        documents = [
            json.loads(row.content) for row in split_documents(fragments).collect()
        ]
    assert [len(rows) for rows in expected] == [113, 6]
    for df, rows in zip(actual, expected):
        assert_rows(df, rows)
    assert len(documents) > 5
