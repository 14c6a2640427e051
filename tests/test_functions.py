"""Tests for exact arithmetic, timezone-independent timestamp functions and late penalties."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql import functions as F

from laneledger.functions import clock, exact
from laneledger.functions.delivery import PenaltyTerms
from laneledger.operators.tables import create_literal_df
from tests.comparing import collect_rows
from tests.examples import make_timestamp, numbers


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(-unscaled if value < 0 else unscaled).scaleb(-scale)


def test_ratio_rounds_once_half_away_from_zero(spark):
    pairs = [
        (2300, 160),
        (-2300, 160),
        (2300, -160),
        (100, 20001),
        (1005, 1000),
        (1, 0),
        (None, 1),
    ]
    actual_df = create_literal_df(spark, pairs, "n int, d int").select(
        exact.ratio("n", "d")
    )

    assert sum(collect_rows(actual_df), ()) == numbers(
        "14.38 -14.38 -14.38 0.00 1.01 - -"
    )


@pytest.mark.parametrize("scale", [0, 1, 2])
def test_ratio_is_exact_near_rounding_ties_with_large_operands(spark, scale):
    rng, pairs = Random(scale), []
    for _ in range(200):
        half_unit = rng.randrange(1, 10**20)
        tie = half_unit * (2 * rng.randrange(-99_999, 99_999) + 1)
        pairs.append(
            (Decimal(tie + rng.choice([-1, 0, 1])), Decimal(2 * half_unit * 10**scale))
        )
    df = create_literal_df(spark, pairs, "n decimal(38,0), d decimal(38,0)")

    actual = collect_rows(df.select(exact.ratio("n", "d", scale)))

    assert actual == [
        (round_half_away_from_zero(Fraction(n) / Fraction(d), scale),) for n, d in pairs
    ]


def test_total_duration_is_exact_beyond_64_bits(spark):
    durations = [2**62 + 1, 2**62 + 3, 2**62 + 5, -7, None]
    df = create_literal_df(
        spark, [(duration,) for duration in durations], "micros bigint"
    )

    assert collect_rows(df.agg(exact.total_duration(F.col("micros")))) == [
        (3 * 2**62 + 2,)
    ]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu", "Pacific/Apia"])
def test_time_arithmetic_ignores_session_timezone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    # This interval starts in the hour skipped by New York's daylight saving transition.
    intervals = [
        (
            make_timestamp("2024-03-10T02:30"),
            make_timestamp("2024-03-10T04:30:00.000001"),
        )
    ]
    actual_df = create_literal_df(
        spark, intervals, "a timestamp_ntz, b timestamp_ntz"
    ).select(
        clock.elapsed_micros("a", "b"),
        clock.add_days("a", F.lit(-1)),
        clock.hour_start("a"),
        clock.week_start("a"),
        clock.year_month("a"),
    )

    assert collect_rows(actual_df)[0] == (
        2 * clock.HOUR + 1,
        make_timestamp("2024-03-09T02:30"),
        make_timestamp("2024-03-10T02:00"),
        date(2024, 3, 4),
        "2024-03",
    )


@pytest.mark.parametrize(
    "terms",
    [
        PenaltyTerms(),
        PenaltyTerms(Decimal("0"), Decimal("0.07"), 3),
        PenaltyTerms(Decimal("1.234567"), Decimal("98765.43211"), 400),
    ],
)
def test_penalty_matches_exact_fractions(spark, terms):
    half_cent_delay = clock.DAY // 100
    delays = [
        -5,
        0,
        1,
        half_cent_delay - 1,
        half_cent_delay,
        2 * clock.DAY,
        10 * clock.DAY,
        999 * clock.DAY,
    ]
    df = create_literal_df(spark, [(delay,) for delay in delays], "micros bigint")

    def compute_expected_cents(micros: int) -> Decimal:
        days = min(Fraction(micros, clock.DAY), terms.max_days)
        penalty = Fraction(terms.fee) + Fraction(terms.per_day) * days
        return round_half_away_from_zero(penalty * 100, 0) if micros > 0 else Decimal(0)

    actual = collect_rows(df.select(terms.cents_due(F.col("micros"))))

    assert actual == [(compute_expected_cents(delay),) for delay in delays]
