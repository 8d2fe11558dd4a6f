"""Example-based and property-based tests for name resolution, exposure lags and panels."""

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from aftergale.operators.exposure import (
    clean_exposure,
    exposure_lags,
    trailing_exposure,
)
from aftergale.operators.naming import Gazetteer, clean_outcome
from aftergale.operators.panels import exposure_outcome_panel
from aftergale.sources.schemas import TABLES
from tests.support.compare import assert_rows
from tests.support.inputs import area_code_row, report, wind

MONTHS_SCHEMA = "adm2_merge_key string, year int, month int"
few_examples = hypothesis_settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def exposure_of(table):
    """Return a function that cleans ``(storm, month, speed)`` wind records for one unit in 2010."""

    def build_exposure(records):
        winds = [
            wind(storm, "S", f"2010-{month:02d}-15", speed)
            for storm, month, speed in records
        ]
        boundaries = table(TABLES["boundaries"], ("S", "Alder", None))
        return clean_exposure(table(TABLES["storm_winds"], *winds), boundaries)

    return build_exposure


def test_area_codes_take_precedence_over_overrides_and_aliases_apply_once(table):
    area_codes = [
        area_code_row("1", "Listed"),
        area_code_row("2", None),
        area_code_row("4", "A"),
        area_code_row("4", "B"),
    ]
    gazetteer = Gazetteer(
        table(TABLES["area_codes"], *area_codes),
        table(
            TABLES["name_overrides"], ("1", "Ignored"), ("2", "Patched"), ("3", "Added")
        ),
        table(TABLES["name_aliases"], ("Added", "A"), ("A", "Renamed")),
    )
    deaths = table(
        TABLES["death_counts"], *(report(f"PH{code}", 2010, 1, 1) for code in "12345")
    )
    assert_rows(
        clean_outcome(deaths, gazetteer).select("adm2", "adm2_name", "adm2_merge_key"),
        [
            ("PH1", "Listed", "Listed"),
            ("PH2", "Patched", "Patched"),
            ("PH3", "Added", "A"),
            ("PH4", "A", "Renamed"),
            ("PH4", "B", "B"),
            ("PH5", None, None),
        ],
    )


@pytest.mark.parametrize("basis", ["rows", "calendar"])
def test_sparse_months_with_row_and_calendar_lags(table, exposure_of, basis):
    weak_winds = [(f"weak {month}", month, 5.0) for month in (1, 7, 8, 10, 11)]
    exposure = exposure_of(
        [("first", 1, 40.0), *weak_winds, ("last", 12, 40.0), (None, 12, None)]
    )
    expected = [
        (1, {"rows": (1, 1), "calendar": (1, 1)}, 77.7536, 2),
        (2, {"rows": (0, 0), "calendar": (1, 1)}, 0.0, 0),
        (7, {"rows": (1, 1), "calendar": (0, 0)}, 9.7192, 1),
        (8, {"rows": (0, 1), "calendar": (0, 0)}, 9.7192, 1),
        (10, {"rows": (0, 1), "calendar": (0, 0)}, 9.7192, 1),
        (11, {"rows": (0, 0), "calendar": (0, 0)}, 9.7192, 1),
        (12, {"rows": (1, 1), "calendar": (1, 1)}, 0.0, 2),
    ]
    outcome = table(MONTHS_SCHEMA, *(("Alder", 2010, month) for month, *_ in expected))
    assert_rows(
        exposure_outcome_panel(exposure, outcome, basis),
        [
            ("Alder", 2010, month, *flags[basis], *rest)
            for month, flags, *rest in expected
        ],
    )


def test_unknown_basis_raises_value_error(table):
    with pytest.raises(ValueError, match="basis"):
        trailing_exposure(
            table(f"{MONTHS_SCHEMA}, cyclone_exposure int"), basis="weeks"
        )


@few_examples
@given(flags=st.lists(st.integers(0, 1), min_size=5, max_size=30))
def test_row_and_calendar_lags_match_without_gaps(table, flags):
    rows = [("Alder", 2010 + i // 12, i % 12 + 1, flag) for i, flag in enumerate(flags)]
    monthly = table(f"{MONTHS_SCHEMA}, cyclone_exposure int", *rows)
    by_rows, by_calendar = (
        trailing_exposure(exposure_lags(monthly, basis=basis), basis=basis)
        for basis in ("rows", "calendar")
    )
    assert_rows(by_rows, by_calendar)


@few_examples
@given(
    records=st.lists(
        st.tuples(
            st.sampled_from(["a", None]),
            st.integers(1, 12),
            st.none() | st.floats(0, 60),
        ),
        min_size=3,
    ),
    months=st.lists(st.none() | st.integers(0, 13), min_size=8),
    basis=st.sampled_from(["rows", "calendar"]),
)
def test_panel_preserves_rows_and_has_nested_windows(
    table, exposure_of, records, months, basis
):
    rows = [("Alder", 2010, month) for month in months]
    panel = exposure_outcome_panel(
        exposure_of(records), table(MONTHS_SCHEMA, *rows), basis
    ).collect()
    assert_rows([row[:3] for row in panel], rows)
    assert all(
        row.cyclone_exposure_1month <= row.cyclone_exposure_3month for row in panel
    )
