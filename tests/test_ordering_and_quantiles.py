import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators.ordering import with_running_totals, with_bin, with_rank
from riskloom.operators.profiling import (
    describe,
    histograms,
    label_correlations,
    profile_missing_values,
    compute_sentinel_rate,
)
from riskloom.operators.quantiles import (
    covering,
    interpolated,
    nearest,
    compute_quantiles,
)
from riskloom.plans.profiles import numeric_summary_approx
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.tables import read_table
from tests.support import data_dir, collect_sorted_tuples


def make_edge_case_samples() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(5)
    return {
        "one": np.array([3.5]),
        "two": np.array([-1.0, 1.0]),
        "seven": np.arange(7.0),
        "constant": np.full(50, 0.1),
        "mostly zero": np.where(rng.random(2_000) < 0.8, 0.0, rng.normal(size=2_000)),
        "crowded": 1e9 + rng.random(3_001),
        "all magnitudes": rng.normal(size=1_000)
        * 10.0 ** rng.integers(-300, 300, 1_000),
        None: rng.integers(-5, 5, 501).astype(float),
    }


def test_running_totals_match_window_function(spark, many_ranges):
    group_key = F.when(F.col("id") % 3 > 0, "hot").when(
        F.col("id") % 2 == 0, F.concat(F.lit("g"), F.col("id") % 50)
    )
    df = spark.range(5_000).select(
        group_key.alias("g"), F.xxhash64("id").alias("x"), (F.col("id") % 7).alias("n")
    )
    totals_df = with_running_totals(df, ["g"], [F.col("x").desc()], ["n"])
    window = Window.partitionBy("g")
    expected_df = df.select(
        "g", "x", F.sum("n").over(window.orderBy(F.desc("x"))), F.sum("n").over(window)
    )
    assert collect_sorted_tuples(
        totals_df, "g", "x", "n_so_far", "n_total"
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("right_closed", [False, True])
@pytest.mark.parametrize("count", [0, 1, 7, 8, 39])
def test_bin_assignment_matches_searchsorted(spark, count, right_closed):
    edges = np.arange(float(count))
    values = np.arange(-1, count + 1, 0.5)
    df = create_local_df(
        spark, [(value, edges) for value in values], "x double, edges array<double>"
    )
    actual = collect_sorted_tuples(
        with_bin(df, "x", F.col("edges"), 39, right_closed=right_closed), "bin_no", "x"
    )
    assert actual == list(
        zip(
            np.searchsorted(edges, values, "left" if right_closed else "right"),
            values,
            strict=True,
        )
    )


def test_ranks_treat_floating_point_error_as_ties_and_sort_nulls_last(spark):
    df = create_local_df(
        spark,
        enumerate([None, 0.3, 0.1 + 0.2, 0.0, 0.31, 0.0, None]),
        "no int, x double",
    )
    assert [
        rank
        for _, rank in collect_sorted_tuples(
            with_rank(df, "rank", F.col("x"), "no"), "no", "rank"
        )
    ] == [6, 2, 3, 4, 1, 5, 7]


@pytest.mark.parametrize("max_values_per_task", [10, 1_000_000])
@pytest.mark.parametrize(
    ("position", "parts"), [(interpolated, 10), (nearest, 4), (covering, 20)]
)
def test_exact_quantiles_match_sort_based_reference(
    spark, many_ranges, position, parts, max_values_per_task
):
    samples = make_edge_case_samples()
    df = create_local_df(
        spark,
        [(g, x) for g, sample in samples.items() for x in sample],
        "g string, value double",
    )
    actual = collect_sorted_tuples(
        compute_quantiles(
            df, ["g"], parts, position, max_values_per_task=max_values_per_task
        )
    )
    assert {group for group, _, _ in actual} == set(samples)
    for group, n, values in actual:
        sorted_values = np.sort(samples[group])
        k = np.arange(parts + 1)
        lower_idx, remainder = np.divmod(k * (n - 1), parts)
        expected = {
            interpolated: (
                sorted_values[lower_idx] * (parts - remainder)
                + sorted_values[lower_idx + (remainder > 0)] * remainder
            )
            / parts,
            nearest: sorted_values[np.floor(k * (n - 1) / parts + 0.5).astype(int)],
            covering: sorted_values[
                np.maximum(np.ceil(k * n / parts).astype(int) - 1, 0)
            ],
        }[position]
        assert (n, values) == (
            len(sorted_values),
            pytest.approx(expected, rel=1e-13, abs=0),
        )


@pytest.mark.parametrize("rank_error", [0.001, 0.02, 0.5])
def test_approximate_quantiles_are_input_values_within_rank_error(spark, rank_error):
    samples = make_edge_case_samples() | {
        "dense": np.random.default_rng(6).uniform(1, 1.2, 20_000)
    }
    df = create_local_df(
        spark,
        [(g, x) for g, sample in samples.items() for x in sample],
        "g string, value double",
    )
    for group, n, values in collect_sorted_tuples(
        compute_quantiles(df, ["g"], 10, covering, rank_error=rank_error)
    ):
        sorted_values = np.sort(samples[group])
        assert (values[0], values[10]) == (sorted_values[0], sorted_values[-1])
        for k, value in enumerate(values):
            assert (
                np.abs(np.flatnonzero(sorted_values == value) + 1 - k * n / 10).min()
                <= rank_error * n + 1
            )


def test_describe_handles_all_null_single_value_and_constant_columns(spark):
    rows = [(None, 4.0, 0.1), (None, float("nan"), 0.1), (None, None, 0.1)]
    df = create_local_df(spark, rows, "empty double, single double, constant double")
    for rank_error in (0.0, 0.1):
        assert collect_sorted_tuples(
            describe(df, rank_error=rank_error),
            "feature",
            "n",
            "null_count",
            "std",
            "p50",
        ) == [
            ("constant", 3, 0, 0.0, 0.1),
            ("empty", 0, 3, None, None),
            ("single", 1, 2, None, 4.0),
        ]


def test_approximate_quartiles_are_within_rank_error(spark):
    payments = read_table(spark, data_dir("sf0.1"), "installments_payments").toArrow()
    summary = numeric_summary_approx(spark, data_dir("sf0.1")).collect()
    assert len(summary) == 4
    for row in summary:
        values = np.sort(payments[row.column_name].drop_null().to_numpy())
        assert (row.n, row.n + row.null_count) == (len(values), payments.num_rows)
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        assert (row.mean, row.std) == pytest.approx((values.mean(), values.std(ddof=1)))
        for probability, quartile in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (
                quartile
                in values[
                    int((probability - 0.001) * row.n) : int(
                        (probability + 0.001) * row.n
                    )
                ]
            )


def test_correlations_preserve_sign_and_skip_constant_columns(spark):
    rows = [(i, i % 2, -3.0 * (i % 2), float(i), 0.1, None) for i in range(40)] + [
        (40, None, 9e9, 9e9, 7.0, 1.0)
    ]
    df = create_local_df(
        spark,
        rows,
        "sk_id_curr int, target int, inverse double, weak double, flat double, empty double",
    )
    ranked = collect_sorted_tuples(
        label_correlations(df), "correlation_rank", "feature", "correlation"
    )
    assert ranked == [
        (1, "inverse", pytest.approx(-1.0)),
        (2, "weak", pytest.approx(0.0433, abs=1e-4)),
    ]


def test_histograms_widen_zero_width_range_and_drop_out_of_range_values(spark):
    rows = [(2.0, x, None) for x in (-0.1, 0.0, 0.5, 1.0, 1.1)]
    df = create_local_df(spark, rows, "flat double, fixed double, empty double")
    assert collect_sorted_tuples(
        histograms(df, {"flat": None, "fixed": (0, 1), "empty": None}, bins=2)
    ) == [
        ("fixed", 0, 0.0, 0.5, 1),
        ("fixed", 1, 0.5, 1.0, 2),
        ("flat", 0, 1.5, 2.0, 0),
        ("flat", 1, 2.0, 2.5, 5),
    ]


def test_profiling_empty_table_returns_zeros(spark):
    empty_df = create_local_df(spark, [], "b int, a int")
    assert collect_sorted_tuples(profile_missing_values(empty_df)) == [
        ("a", 0, 0.0, 2),
        ("b", 0, 0.0, 1),
    ]
    assert collect_sorted_tuples(compute_sentinel_rate(empty_df)) == [(0, 0.0)]
