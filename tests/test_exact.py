from collections import defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import INF, make_partitioned_df
from trackmill.functions.exact import (
    HALF_AWAY,
    HALF_EVEN,
    exact_mean,
    exact_sum_as_double,
    percentage,
    round_half_away,
)
from trackmill.operators.totals import TotalsSpec, mean_from_totals

short_decimals = st.integers(-20_000, 20_000).map(lambda n: n / 2000)
long_decimals = st.floats(-300, 300).filter(lambda value: abs(value) > 1e-3)


def exact_mean_exprs(weight: str | None = None) -> list:
    return [exact_mean("x", 3, rounding, weight) for rounding in (HALF_EVEN, HALF_AWAY)]


def reference_mean(values: list[float], scale: int, rounding: str) -> float:
    with localcontext(prec=400):
        mean = sum(Decimal(repr(value)) for value in values) / len(values)
        return float(mean.quantize(Decimal(1).scaleb(-scale), rounding))


@given(
    st.lists(
        st.tuples(st.integers(0, 80), short_decimals | long_decimals),
        min_size=150,
        max_size=200,
    )
)
def test_exact_mean_matches_decimal_arithmetic(spark, rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = make_partitioned_df(
        spark, key=[key for key, _ in rows], x=[value for _, value in rows]
    )
    for key, half_even, half_away in (
        df.groupBy("key").agg(*exact_mean_exprs()).collect()
    ):
        assert half_even == reference_mean(groups[key], 3, ROUND_HALF_EVEN)
        assert half_away == reference_mean(groups[key], 3, ROUND_HALF_UP)


@pytest.mark.parametrize(
    ("values", "even", "away"),
    [
        ([0.5, 0.501], 0.5, 0.501),
        ([-0.5, -0.501, None], -0.5, -0.501),
        ([0.1234567890123, 0.8775432109877], 0.5, 0.501),
        ([0.1 + 0.2, 0.701], 0.501, 0.501),
        ([1e300, 3e300], 2e300, 2e300),
        ([1.0, INF], INF, INF),
    ],
)
def test_exact_mean_handles_rounding_ties_and_extreme_values(spark, values, even, away):
    assert make_partitioned_df(spark, x=values).agg(*exact_mean_exprs()).first() == (
        even,
        away,
    )


def test_exact_mean_applies_frequency_weights(spark):
    weighted_df = make_partitioned_df(
        spark,
        x=[0.1234567890123, 0.8775432109877, 0.5, 0.501],
        n=[3, 3, 10**12, 10**12],
    )
    assert weighted_df.agg(*exact_mean_exprs(weight="n")).first() == (0.5, 0.501)


@given(st.lists(short_decimals | st.floats(-1e15, 1e15), min_size=200, max_size=300))
def test_round_half_away_uses_decimal_representation(spark, values):
    rounded_df = make_partitioned_df(spark, x=[1.005, *values]).select(
        "x", round_half_away("x", 2), round_half_away("x", 3)
    )
    for value, rounded_2dp, rounded_3dp in rounded_df.collect():
        assert (rounded_2dp, rounded_3dp) == (
            reference_mean([value], 2, ROUND_HALF_UP),
            reference_mean([value], 3, ROUND_HALF_UP),
        )


def test_percentage_handles_rounding_ties_and_zero_denominator(spark):
    counts_df = make_partitioned_df(spark, part=[1, 3, 0], whole=[800, 800, 0]).orderBy(
        F.desc("whole"), "part"
    )
    percentage_exprs = (
        percentage(F.col("part"), F.col("whole"), 2, rounding)
        for rounding in (HALF_EVEN, HALF_AWAY)
    )
    assert counts_df.select(*percentage_exprs).collect() == [
        (0.12, 0.13),
        (0.38, 0.38),
        (None, None),
    ]


def test_totals_recover_precision_after_large_value_is_retracted(spark):
    spec = TotalsSpec(by=["key"], means=["x"])
    initial_df = spec.of(
        make_partitioned_df(spark, key=["a", "a", "a", "b"], x=[0.5, 0.501, 1e200, 1.0])
    )
    updated_df = spec.after(
        initial_df,
        make_partitioned_df(
            spark, key=["a", "b", "c"], x=[1e200, 1.0, None], sign=[-1, -1, 1]
        ),
    )
    mean = mean_from_totals("x", 3, HALF_AWAY)
    assert dict(initial_df.select("key", mean).collect()) == {
        "a": pytest.approx(1e200 / 3),
        "b": 1.0,
    }
    assert dict(updated_df.select("key", mean).collect()) == {"a": 0.501, "c": None}


def test_totals_and_exact_mean_fall_back_to_double_at_same_magnitude(spark):
    df = make_partitioned_df(
        spark, key=list("aabbcc"), x=[3e9 + 0.5, 3000000000.501, 9e14, 9e14, 4e15, 2.0]
    )
    from_totals_df = (
        TotalsSpec(by=["key"], means=["x"])
        .of(df)
        .select("key", mean_from_totals("x", 3, HALF_AWAY))
    )
    direct_df = df.groupBy("key").agg(exact_mean("x", 3, HALF_AWAY))
    assert (
        dict(from_totals_df.collect())
        == dict(direct_df.collect())
        == {"a": 3000000000.501, "b": 9e14, "c": 2e15 + 1}
    )


def test_exact_sum_is_rounded_only_once(spark):
    plays_df = (
        make_partitioned_df(spark, x=[2.0**53, *[0.5] * 8])
        .orderBy(F.desc("x"))
        .limit(9)
    )
    assert plays_df.agg(exact_sum_as_double("x")).first() == (2.0**53 + 4,)
