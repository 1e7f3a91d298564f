import numpy as np
import pytest

from tests.building import INF, NAN, make_partitioned_df
from trackmill.operators.quantiles import QUARTILES, column_quantiles, quantiles
from trackmill.operators.series import melt

QUANTILE_PROBABILITIES = {
    "p0": 0.0,
    "p10": 0.1,
    "q1": 0.25,
    "third": 1 / 3,
    "median": 0.5,
    "q3": 0.75,
    "p100": 1.0,
}


def make_edge_case_columns(size: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(size)
    return {
        "normal": rng.normal(size=size),
        "neighbours": 1e9
        + np.spacing(1e9) * rng.integers(0, 50, size) * 10 ** rng.integers(0, 12, size),
        "all magnitudes": rng.choice([-1, 1], size)
        * 10 ** rng.uniform(-320, 308, size),
        "subnormal": 5e-324 * 4096 * rng.integers(-100, 100, size),
        "one third alike": np.where(
            rng.random(size) < 1 / 3, 7.0, rng.lognormal(2, 3, size)
        ),
        "two values": rng.integers(0, 2, size).astype(float),
        "constant": np.full(size, -0.1),
    }


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5000])
def test_exact_quantiles_match_numpy(spark, size):
    columns = make_edge_case_columns(size)
    rows = column_quantiles(
        make_partitioned_df(spark, **columns), list(columns), QUANTILE_PROBABILITIES
    ).collect()
    assert len(rows) == len(columns)
    for feature, value_count, *actual in rows:
        assert value_count == size
        expected = np.quantile(columns[feature], list(QUANTILE_PROBABILITIES.values()))
        np.testing.assert_allclose(actual, expected, rtol=4e-15, atol=1e-322)


def test_interpolation_is_exact_in_decimal_and_ignores_null_and_nan(spark):
    df = make_partitioned_df(
        spark,
        a=[1, 2, 3, 10],
        b=[0.1, 0.2, None, NAN],
        c=[NAN, None, None, None],
        d=[-INF, 1.0, 2.0, INF],
    )
    actual = {
        row[0]: row[1:] for row in column_quantiles(df, df.columns, QUARTILES).collect()
    }
    assert actual == {
        "a": (4, 1.75, 2.5, 4.75),
        "b": (2, 0.125, 0.15, 0.175),
        "d": (4, -INF, 1.5, INF),
    }


def test_weighted_quantiles_support_weights_in_the_trillions(spark):
    weighted_df = make_partitioned_df(
        spark,
        key=["a"] * 3,
        value=[1.0, 1.00001, 3.0],
        weight=[10**12, 10**12, 2 * 10**12],
    )
    assert quantiles(weighted_df, ["key"], QUARTILES).first() == (
        "a",
        4 * 10**12,
        1.0000075,
        2.000005,
        3.0,
    )


@pytest.mark.parametrize(
    "likely", [[(-0.1, 0.1)], [(5.0, 6.0)], [(1.0, 1.0), (-1.0, 2.0)]]
)
def test_range_hints_do_not_affect_result(spark, likely):
    values = np.random.default_rng(0).normal(size=20_001)
    result_df = quantiles(
        melt(make_partitioned_df(spark, x=values), ["x"]),
        ["feature_no"],
        {"median": 0.5},
        likely=likely,
    )
    assert result_df.first().median == np.median(values)


def test_approximate_quantiles_are_within_rank_error(spark):
    size, relative_error = 20_000, 0.001
    columns = make_edge_case_columns(size)
    for feature, _, *estimates in column_quantiles(
        make_partitioned_df(spark, **columns), list(columns), QUARTILES, relative_error
    ).collect():
        values = columns[feature]
        assert estimates == sorted(estimates)
        for probability, estimate in zip(QUARTILES.values(), estimates, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (
                probability + relative_error
            ) * size + 1
            assert (values <= estimate).sum() >= (
                probability - relative_error
            ) * size - 1
