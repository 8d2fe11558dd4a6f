"""Builders for test input tables. All places, storms and counts are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aftergale.sources.schemas import TABLES

NAN, INF = float("nan"), float("inf")

# Strings that can break CSV round trips, joins or comparisons.
EDGE_CASE_STRINGS = [
    *["NA", "NA ", " NA", "", " ", "\tTab\t", "007", "#hash", "NaN", "null"],
    *[
        'Say "when"',
        '"',
        "a,b",
        "back\\slash",
        'end\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
    ],
    *["Peña", "Pen\u0303a", "\U0001f300", "kind:value"],
]


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table using the schema of the named input table."""
    schema = to_arrow_schema(TABLES[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables and return the folder. Unspecified tables are written empty."""
    for table_name in TABLES:
        append_input_file(folder, table_name, rows.get(table_name, []))
    return str(folder)


def append_input_file(folder: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Atomically add a part file to an input table so a stream never reads a partial file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_draft"
    pq.write_table(arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def wind(
    storm_id, unit_id, event_time: str, speed, received: str | None = None
) -> tuple:
    """Build a ``storm_winds`` row, parsing timestamps from ISO strings."""
    received_at = received and datetime.fromisoformat(received)
    return storm_id, unit_id, datetime.fromisoformat(event_time), speed, received_at


def report(
    code,
    year,
    month,
    deaths,
    population=1000.0,
    sex="Female",
    received: str | None = None,
) -> tuple:
    """Build a ``death_counts`` row with a fixed region, age group and office."""
    received_at = received and datetime.fromisoformat(received)
    return code, "North", year, month, sex, "65+", 1, deaths, population, received_at


def area_code_row(code, name, remark=None, population=None) -> tuple:
    """Build an ``area_codes`` row."""
    return (
        code and f"0{code}",
        name,
        code,
        "Province",
        remark,
        None,
        None,
        None,
        population,
        remark,
    )


def edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate small tables with many nulls, duplicates, boundary values and edge-case names."""
    choice = random.Random(seed).choice
    names = ["Alder", "Birch", "Cedar", "cedar", "Cedar ", *EDGE_CASE_STRINGS]
    codes = [f"{i:09d}" for i in range(1, len(names) + 4)]
    shape_ids = [f"S{i}" for i in range(len(names))]
    polygon_template = '{"type":"Polygon","coordinates":[[[%d,0],[1,0],[0,1]]]}'
    arrival_times = [
        None,
        datetime(2010, 3, 14, 2, 30, 0, 123456),
        datetime(2021, 12, 31, 23, 59, 59),
        datetime(2022, 1, 1),
        datetime(2022, 12, 31, 23, 59, 59),
        datetime(2023, 1, 1),
    ]

    def weighted_choice(common: list, rare: list):
        return choice(choice([common] * 5 + [rare]))

    def make_wind_row() -> tuple:
        month = datetime(
            weighted_choice([2006, 2007, 2022], [2005, 2014, 2023]),
            choice(range(1, 13)),
            1,
        )
        threshold_speeds = [
            34 / 1.94384,
            64 / 1.94384,
            17.49,
            17.5,
            32.92,
            32.93,
            40.0,
            40.0,
        ]
        return (
            weighted_choice(
                ["T1", "T2", "T3", "t1"], [None, "", "NA", f"T{month:%y%m}"]
            ),
            weighted_choice(
                shape_ids[:3], [*shape_ids, "twin", "copy", "blank", "s0", " S0", None]
            ),
            weighted_choice(
                [month, month - timedelta(microseconds=1), month + timedelta(days=9)],
                [None],
            ),
            weighted_choice(
                [0.0, 3.5, 9.0, 12.25, -999.0], [*threshold_speeds, None, NAN]
            ),
            choice(arrival_times),
        )

    def make_death_row() -> tuple:
        prefixed_codes = [f"PH{code}" for code in codes]
        malformed_codes = [
            None,
            codes[0],
            f"ph{codes[0]}",
            f"PH{codes[0]}\n",
            f"PHPH{codes[0]}",
            "PH",
        ]
        return (
            weighted_choice(prefixed_codes[:3], prefixed_codes + malformed_codes),
            weighted_choice(
                [f"Region {letter}" for letter in "ABCDEFGHIJKL"],
                [None, *EDGE_CASE_STRINGS],
            ),
            weighted_choice(
                [2006, 2007, 2022], [None, 2005, 2014, 2023, -1, 2**31 - 1]
            ),
            weighted_choice([*range(1, 13), 7, 7], [None, 0, 13, 99]),
            weighted_choice(["Female", "Male"], [None, "male"]),
            weighted_choice(["0-14", "65+"], [None]),
            weighted_choice([1], [None, 2**40]),
            weighted_choice([0, 1, 2, 3, 5, 8, 130, 1500], [None, -1, 4, 4]),
            weighted_choice(
                [900.0, 1234.5, 2.5e7, 80_000.0], [None, NAN, 0.0, -5.0, 0.125]
            ),
            choice(arrival_times),
        )

    def make_temperature_row(file_year: int) -> tuple:
        year = weighted_choice([file_year], [file_year - 1])
        valid_dates = [
            f"{year}-{month:02d}-{day:02d}"
            for month in (1, 2, 7, 12)
            for day in (1, 2, 28)
        ]
        invalid_dates = [
            None,
            "",
            "NA",
            f"{year}-02-30",
            f"{year}-7-1",
            f" {year}-07-01",
            "31.07.2009",
        ]
        series_index = weighted_choice([0, 1, 2], [3, 4, None])
        return (
            None if series_index is None else f"G{series_index}",
            weighted_choice(
                [names[series_index or 0]] * 9,
                [names[series_index or 0]] * 20 + [None, "Birch"],
            ),
            weighted_choice(
                [*valid_dates, f"{year}-12-31", f"{year}-02-29"],
                [*invalid_dates, f"{year}-07-01\n"],
            ),
            weighted_choice([24.5, 25.0, 25.5, 27.25, -0.5], [None, NAN]),
            file_year,
        )

    winds = [make_wind_row() for _ in range(700)]
    deaths = [make_death_row() for _ in range(1500)] + [
        report(f"PH{codes[0]}", 2014, 7, 3, INF)
    ]
    file_years = [*range(2005, 2024), *[2006, 2007, 2008, 2022] * 100]
    return {
        "storm_winds": winds + winds[:40],
        "death_counts": deaths + deaths[:60],
        "daily_temperature": [
            *map(make_temperature_row, file_years),
            ("late", "Late", None, None, 2023),
        ],
        "area_codes": [
            *(
                area_code_row(code, name, name, 0.1 + 0.2)
                for code, name in zip(codes, names)
            ),
            *(
                area_code_row(codes[1], name, population=NAN)
                for name in ("Birch", "Old Birch")
            ),
            area_code_row(codes[3], None),
            area_code_row(codes[-3], None, population=INF),
            area_code_row(None, "Codeless"),
            (None,) * 10,
        ],
        "boundaries": [
            *(
                (shape_id, name, polygon_template % i)
                for i, (shape_id, name) in enumerate(zip(shape_ids, names))
            ),
            ("twin", "Alder", polygon_template % 99),
            ("copy", "Birch", polygon_template % 1),
            ("blank", None, None),
            ("blank too", None, None),
            ("unused", "Codeles", None),
        ],
        "name_overrides": [
            (codes[0], "Never Used"),
            (codes[-3], "Alder"),
            (codes[-2], "Elder"),
        ],
        "name_aliases": [
            *[("Old Birch", "Birch"), ("Elder", "Old Birch"), ("Cedar", "Cedar")],
            *[("Tick", "Tock"), ("Tock", "Tick"), ("Tail", "Tick"), ("Pine", "Cedar")],
        ],
    }
