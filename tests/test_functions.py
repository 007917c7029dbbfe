import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.dates import utc_date, utc_month
from riskloom.functions.numeric import (
    distinct_ascending,
    double_array,
    floor_at_zero,
    interpolate,
    safe_divide,
)
from riskloom.functions.parsing import parse_decimal, parse_integer, parse_whole_number
from riskloom.functions.reasons import readable_number, reason_label
from riskloom.functions.risk import PointScale, age_band, credit_score, risk_segment
from riskloom.functions.text import string_array, unknown_to_null
from riskloom.sources.small_tables import create_local_df


@pytest.fixture
def apply(spark):
    def apply_to_values(function, values, data_type="double"):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return df.select(function(F.col("x"))).toArrow().column(0).to_pylist()

    return apply_to_values


def test_scores_are_anchored_and_not_capped(apply):
    pds = [0.0, 0.016, 1 / 51, 0.05, 0.15, 0.5, 0.532, 1.0, None]
    assert apply(credit_score, pds) == [1314, 615, 600, 530, 443, 318, 309, -679, None]


def test_doubling_odds_adds_points_to_double(apply):
    scale = PointScale(base_points=500, base_odds=10, points_to_double=20)
    assert apply(lambda pd: credit_score(pd, scale), [1 / 11, 1 / 21, 1 / 41]) == [
        500,
        520,
        540,
    ]


def test_segments_include_their_lower_bound(apply):
    assert apply(risk_segment, [0.01, 0.05, 0.1, 0.15, 0.4, None]) == [
        "low",
        "medium",
        "medium",
        "high",
        "high",
        None,
    ]


def test_age_bands_include_their_upper_bound(apply):
    days = [
        -30 * 365,
        -31 * 365,
        -60 * 365,
        -61 * 365,
        -200 * 365,
        -201 * 365,
        -100,
        0,
        400,
        -(2**63),
        None,
    ]
    assert (
        apply(age_band, days, "bigint")
        == ["<30", "30-40", "50-60", "60+", "60+"] + [None] * 6
    )


def test_safe_divide_and_floor_at_zero_propagate_nulls(apply):
    assert apply(lambda x: safe_divide(F.lit(1), x), [4.0, 0.0, -0.0, None]) == [
        0.25,
        None,
        None,
        None,
    ]
    assert apply(floor_at_zero, [-3.0, 2.0, None]) == [0.0, 2.0, None]


def test_unknown_to_null_matches_only_exact_tokens(apply):
    assert apply(unknown_to_null, ["", "XNA", "xna", " XNA", " ", None], "string") == [
        None,
        None,
        "xna",
        " XNA",
        " ",
        None,
    ]


def test_array_literals_round_trip_through_sql(apply):
    texts = [
        "",
        "it's",
        'say "hi"',
        "back\\slash",
        "${spark.master}",
        "line\nbreak",
        "Mühle 😀",
        "\x00",
    ]
    numbers = [0.1 + 0.2, -1e-320, 1.7976931348623157e308, float("-inf")]
    assert apply(lambda _: string_array(texts), [0.0]) == [texts]
    assert apply(lambda _: double_array(numbers), [0.0]) == [numbers]


def test_distinct_ascending_ignores_floating_point_error(apply):
    numbers = [-2.0, -2.0 + 1e-15, 0.0, 0.0, 1e-30, 0.3, 0.1 + 0.2, 0.30001]
    assert apply(distinct_ascending, [numbers], "array<double>") == [
        [-2.0, 0.0, 1e-30, 0.3, 0.30001]
    ]


@pytest.mark.parametrize("knots", [1, 2, 3, 8, 500])
def test_interpolation_matches_numpy(apply, knots):
    rng = np.random.default_rng(knots)
    xs = np.sort(rng.random(knots))
    ys = np.sort(rng.random(knots))
    points = [*xs, *rng.uniform(-0.2, 1.2, 200)]
    *values, null_result = apply(lambda x: interpolate(x, xs, ys), [*points, None])
    assert values == pytest.approx(np.interp(points, xs, ys), abs=1e-14)
    assert null_result is None


def test_readable_number_matches_python_formatting(apply):
    rng = random.Random(3)
    numbers = [
        0.15,
        12.0,
        100.5,
        101.5,
        99.95,
        99.949,
        -0.0,
        4e-5,
        9.996e-5,
        0.0001,
        0.125,
        12.25,
        1e15,
        3e18,
        1e30,
    ]
    numbers += [
        float(f"{rng.randrange(100, 1000)}5e{rng.randint(-12, 1)}")
        for _ in range(3_000)
    ]
    numbers += [rng.random() * 10.0 ** rng.randint(-9, 36) for _ in range(3_000)]
    numbers += [-number for number in numbers]
    expected = [
        format(number + 0.0, ".0f" if abs(number) >= 100 else ".3g")
        for number in numbers
    ]
    assert apply(readable_number, [*numbers, None]) == [*expected, None]


def test_readable_number_handles_extreme_values(apply):
    assert all(apply(readable_number, [1e300, -1e300, math.inf, 5e-324]))


def test_reason_labels():
    assert reason_label("ext_source_3", "some agency") == "external score (source 3)"
    assert reason_label("amt_credit", "loan amount") == "loan amount"
    assert reason_label("ext_source_3_mean", None) == "ext_source_3_mean"


def test_parsers_are_strict(apply):
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,000",
        "1_0",
        "٣",
        ".",
        "-",
        None,
    ]
    for parser in (parse_integer, parse_decimal, parse_whole_number):
        assert apply(parser, invalid, "string") == [None] * len(invalid)

    texts = [
        "+7",
        "-007",
        "2.0",
        "2.5",
        ".5",
        "2e3",
        str(2**63 - 1),
        str(2**63),
        f"{-(2**63)}.0",
    ]
    assert apply(parse_integer, texts, "string") == [
        7,
        -7,
        None,
        None,
        None,
        None,
        2**63 - 1,
        None,
        None,
    ]
    assert apply(parse_decimal, texts, "string") == [float(text) for text in texts]
    assert apply(parse_whole_number, texts, "string") == [
        7,
        -7,
        2,
        None,
        None,
        2000,
        2**63 - 1,
        None,
        -(2**63),
    ]


def test_date_functions_use_utc_regardless_of_session_timezone(apply):
    timestamps = [
        "2024-01-31 23:59:59.999999Z",
        "2024-02-01 00:00:00Z",
        "1969-12-31 23:59:59.5Z",
    ]
    days = apply(
        lambda text: utc_date(text.cast("timestamp")).cast("string"),
        timestamps,
        "string",
    )
    months = apply(
        lambda text: utc_month(text.cast("timestamp")).cast("string"),
        timestamps,
        "string",
    )
    assert days == ["2024-01-31", "2024-02-01", "1969-12-31"]
    assert months == ["2024-01-01", "2024-02-01", "1969-12-01"]
