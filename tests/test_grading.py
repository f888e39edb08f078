"""Boundary-value and property-based tests for the grading rule."""

import random
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatgrade.functions.exact import Ratio
from heatgrade.operators.readings import with_grades
from tests.support.compare import collect_by_key
from tests.support.tables import create_df

READING_SCHEMA = """
    id string, t_observed decimal(9,3), t_environment decimal(9,3), t_similar_unit decimal(9,3),
    measured_current decimal(9,3), nominal_current decimal(9,3), t_sticker string,
    t_max decimal(9,3), t_excess decimal(9,3)"""

# (observed, ambient, similar unit, measured, nominal, sticker) -> (band, camera grade, grade, excess),
# for a contact with a maximum temperature of 90 °C and a maximum temperature rise of 40.
CASES = {
    "low, on the limit": ((30, 20, None, 29, 100, None), ("LOW", 3, 3, 0)),
    "low, just over": ((30.1, 20, None, 29, 100, None), ("LOW", 1, 1, 0.1)),
    "negative load is low": ((31, 20, None, 80, -100, None), ("LOW", 1, 1, 1)),
    "medium begins at 0.3": ((40.8, 20, 30, 30, 100, None), ("MEDIUM", 2, 2, 0)),
    "medium, just under": ((40.71, 20, 30, 30, 100, None), ("MEDIUM", 3, 3, 0)),
    "medium, lost in floating point": (
        (49.2, 20, 30, 40, 100, None),
        ("MEDIUM", 2, 2, 0),
    ),
    "medium is never critical": ((200, 20, 30, 50, 100, None), ("MEDIUM", 2, 2, 140)),
    "fallback, on the limit": ((34.4, 20, None, 50, 100, None), ("MEDIUM", 3, 3, 0)),
    "fallback jumps to critical": ((38, 20, None, 50, 100, None), ("MEDIUM", 1, 1, 10)),
    "high begins at 0.6": ((34.4, 20, None, 60, 100, None), ("HIGH", 2, 2, 0)),
    "high, lost in floating point": (
        (45.6, 20, None, 80, 100, None),
        ("HIGH", 2, 2, 0),
    ),
    "high, both currents negative": (
        (45.6, 20, None, -80, -100, None),
        ("HIGH", 2, 2, 0),
    ),
    "high, just under": ((45.5, 20, None, 80, 100, None), ("HIGH", 3, 3, 0)),
    "full load, 30 over": ((90, 20, None, 100, 100, None), ("HIGH", 2, 2, 30)),
    "full load, more than 30 over": (
        (90.1, 20, None, 100, 100, None),
        ("HIGH", 1, 1, 30.1),
    ),
    "overload is not scaled": ((60, 20, None, 120, 100, None), ("OVERLOAD", 2, 2, 0)),
    "zero current": ((91, 20, None, 0, 100, None), ("OVERLOAD", 1, 1, 31)),
    "unknown currents": ((59.9, 20, None, None, None, None), ("OVERLOAD", 3, 3, 0)),
    "sticker alone": ((None, 20, None, 80, 100, ">100"), ("HIGH", 3, 2, 10)),
    "sticker on the limit": ((None, 20, None, 80, 100, "90-110"), ("HIGH", 3, 2, 0)),
    "sticker's first number only": (
        (None, 20, None, 80, 100, "70-100"),
        ("HIGH", 3, 3, 0),
    ),
    "sticker without digits": ((None, 20, None, 80, 100, "９０"), ("HIGH", 3, 3, 0)),
    "sticker with 61 digits": (
        (None, 20, None, 80, 100, "1" + "0" * 60),
        ("HIGH", 3, 2, 1e60),
    ),
    "no air temperature": ((150, None, None, 80, 100, None), ("HIGH", 3, 3, 0)),
    "camera's grade, sticker's excess": (
        (35, 20, None, 10, 100, "120"),
        ("LOW", 1, 1, 30),
    ),
}

MAX_UNSCALED_VALUE = 999_999_999

measurements = st.integers(-MAX_UNSCALED_VALUE, MAX_UNSCALED_VALUE).map(
    lambda n: Decimal(n).scaleb(-3)
)
positive_measurements = st.integers(1, MAX_UNSCALED_VALUE).map(
    lambda n: Decimal(n).scaleb(-3)
)
temperatures = st.integers(-500, 3000).map(lambda n: Decimal(n).scaleb(-1))
currents = st.none() | st.integers(-20, 150)
fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def graded_cases(spark):
    rows = [(name, *reading, 90, 40) for name, (reading, _) in CASES.items()]
    grade_columns = (
        "load_factor_range",
        "criticality_load_numeric",
        "criticality_numeric",
    )
    return collect_by_key(
        with_grades(create_df(spark, READING_SCHEMA, rows)),
        "id",
        *grade_columns,
        "t_over_max_excess",
    )


@pytest.mark.parametrize("case", CASES)
def test_grades_match_expected_values(graded_cases, case):
    *grades, excess = CASES[case][1]
    assert graded_cases[case] == (*grades, pytest.approx(excess, rel=1e-14, abs=0))


def test_load_bands_are_exact_within_one_milliampere_of_boundaries(spark):
    rng = random.Random(2)
    nominals = [
        10,
        MAX_UNSCALED_VALUE - 1,
        *(rng.randrange(10, MAX_UNSCALED_VALUE) for _ in range(300)),
    ]
    pairs = [
        (nominal * tenths // 10 + offset, nominal)
        for nominal in nominals
        for tenths in (3, 6, 10)
        for offset in (-1, 0, 1)
    ]
    rows = [
        (f"{m}/{n}", 50, 20, None, Decimal(m) / 1000, Decimal(n) / 1000)
        for m, n in set(pairs)
    ]
    bands = collect_by_key(
        with_grades(create_df(spark, READING_SCHEMA, rows)), "id", "load_factor_range"
    )
    for quotient, band in bands.items():
        load = Fraction(quotient)
        band_index = (load >= Fraction(3, 10)) + (load >= Fraction(6, 10)) + (load > 1)
        assert band == ("LOW", "MEDIUM", "HIGH", "OVERLOAD")[band_index]


@fast_settings
@given(
    st.lists(st.tuples(temperatures, st.none() | temperatures, currents), min_size=30)
)
def test_severity_never_decreases_as_temperature_rises(spark, readings):
    deltas = (0, Decimal("0.1"), 7, 40)
    rows = [
        (
            f"{index}+{delta}",
            observed + delta,
            20,
            similar_unit,
            measured,
            100,
            None,
            90,
            40,
        )
        for index, (observed, similar_unit, measured) in enumerate(readings)
        for delta in deltas
    ]
    grade_by_id = collect_by_key(
        with_grades(create_df(spark, READING_SCHEMA, rows)), "id", "criticality_numeric"
    )
    for index in range(len(readings)):
        grades = [grade_by_id[f"{index}+{delta}"] for delta in deltas]
        assert grades == sorted(grades, reverse=True)


@fast_settings
@given(st.lists(st.tuples(measurements, positive_measurements), min_size=30))
def test_ratio_rounding_matches_exact_arithmetic(spark, pairs):
    ties = [(Decimal(odd), Decimal(200)) for odd in range(-9, 10, 2)]
    pairs = dict(enumerate(pairs + ties))
    ratio = Ratio(F.col("top"), F.col("bottom"))
    rounded_df = create_df(
        spark,
        "id int, top decimal(9,3), bottom decimal(9,3)",
        [(n, *p) for n, p in pairs.items()],
    ).withColumns(
        {"even": ratio.rounded(2), "up": ratio.rounded(2, halves_to_even=False)}
    )
    for row_id, (half_even, half_up) in collect_by_key(
        rounded_df, "id", "even", "up"
    ).items():
        exact = Fraction(pairs[row_id][0]) / Fraction(pairs[row_id][1])
        assert half_even == round(exact, 2)
        assert half_up * 100 == floor(exact * 100 + Fraction(1, 2))
