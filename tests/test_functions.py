"""Test column expressions against exact arithmetic and hand-written cases."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatebook.functions import arithmetic, calendar, text
from gatebook.operators.cleaning import CHANNEL_ALIASES
from gatebook.reports import standard
from tests.building import make_df


def evaluate(spark, ddl, rows, column):
    return [value for (value,) in make_df(spark, ddl, rows).select(column).collect()]


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(magnitude if value > 0 else -magnitude, 10**places))


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_round_ratio_is_exact_in_python_and_in_sql(spark, places):
    pairs = [
        (Decimal(num) / 100, denom)
        for num in range(-300, 2100, 5)
        for denom in (-8, 2, 3)
    ]
    pairs += [
        (Decimal("2.01"), 2),
        (Decimal("9999999999.99"), 2),
        (Decimal("9" * 16), 1),
    ]
    expected = [
        round_half_away_from_zero(Fraction(num) / denom, places) for num, denom in pairs
    ]
    pairs += [(Decimal(1), 0), (None, 1), (Decimal(1), None)]
    standard.register_sql_functions(spark)
    sql_expr = F.expr(f"round_ratio(a, b, {places})")
    for column in (arithmetic.round_ratio("a", "b", places), sql_expr):
        assert (
            evaluate(spark, "a decimal(18,2), b bigint", pairs, column)
            == expected + [None] * 3
        )


def test_divide_half_even_distinguishes_exact_ties_from_near_ties(spark):
    large = 10**25
    pairs = [(num, denom) for num in range(-60, 60) for denom in (1, 2, 4, 7, 20, 21)]
    pairs += [
        (sign * (5 * large + offset), 2 * large)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    pairs += [(large + 1, 2), (-large - 3, 2)]
    column = arithmetic.divide_half_even(F.col("a"), F.col("b"))
    actual = evaluate(spark, "a decimal(38,0), b decimal(38,0)", pairs, column)
    assert actual == [round(Fraction(num, denom)) for num, denom in pairs]


@pytest.mark.parametrize("count", [1, 9, 10, 12, 37])
def test_tile_equals_ntile(spark, count):
    df = spark.range(1, count + 1).select(
        arithmetic.tile(F.col("id"), count, 10), F.ntile(10).over(Window.orderBy("id"))
    )
    assert all(actual == expected for actual, expected in df.collect())


def test_quantile_start_positions_match_pandas_qcut():
    for count in [*range(2, 200), 40_003]:
        starts = [
            arithmetic.quantile_start_position(score, count, 5) for score in range(2, 6)
        ]
        positions = range(1, count + 1)
        scores = [
            1 + sum(position >= start for start in starts) for position in positions
        ]
        assert scores == list(pd.qcut(list(positions), 5, labels=False) + 1)


# Fictional city names with deliberately inconsistent casing and whitespace.
CITIES = {
    "ISLE OF ELM": "Isle of Elm",
    "Isle Of Elm": "Isle of Elm",
    "Of": "of",
    "Elm\n": "Elm",
    "OFFWICK PARK": "Offwick Park",
    "alder-UNDER-birch": "Alder-Under-Birch",
    "\t\xa0d'ÉMERY  le haut\u3000": "D'Émery  Le Haut",
    "ЛЕСОВО": "Лесово",
    "ΛΟΦΟΣ": "Λοφος",
    "E\u0301MERY": "E\u0301mery",
    "霧町 2nd": "霧町 2Nd",
    " \t": "",
    "elm " * 5000: ("Elm " * 5000).strip(),
    None: None,
}


@pytest.mark.parametrize("icu", ["true", "false"])
def test_standardize_case_is_idempotent(spark, configure, icu):
    configure({"spark.sql.icu.caseMappings.enabled": icu})
    rows = [(city,) for city in CITIES]
    standardized = text.standardize_case("city")
    for column in (standardized, text.standardize_case(standardized)):
        assert evaluate(spark, "city string", rows, column) == list(CITIES.values())


def test_canonicalize_labels_preserves_case_of_unknown_labels(spark):
    cases = {
        "WEB": "Website",
        " Mobile \xa0App\t": "Mobile App",
        "box   office": "box office",
        "web shop": "web shop",
        " ": "",
        None: None,
    }
    column = text.canonicalize_labels("label", CHANNEL_ALIASES)
    assert evaluate(
        spark, "label string", [(label,) for label in cases], column
    ) == list(cases.values())


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_to_utc_date_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        (datetime(2024, 1, 31, 23, 59, 59, 999_999, UTC),),
        (datetime(2024, 2, 1, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),),
    ]
    actual = evaluate(
        spark, "moment timestamp", timestamps, calendar.to_utc_date("moment")
    )
    assert actual == [date(2024, 1, 31), date(2024, 2, 1), date(1969, 12, 31)]
