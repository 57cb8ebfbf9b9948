import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, rows
from tillwise.defaults import TEST_MONTHS
from tillwise.functions.dates import add_months
from tillwise.operators import demand, forecast_models
from tillwise.operators.sales import sales_lines
from tillwise.plans import demand as jobs
from tillwise.plans.shop import Shop
from tillwise.sources.scratch import create_literal_df
from tillwise.sources.warehouse import Warehouse

KEYS = ["product_id"]


def make_monthly_series(spark, units: list[int | None], last: date = TEST_MONTHS[-1]):
    """Build one product's monthly series ending at ``last``; None marks a month with no sales."""
    monthly_units = [
        (add_months(last, -lag), value) for lag, value in enumerate(reversed(units))
    ]
    return create_literal_df(
        spark,
        [(1, 1, month, value) for month, value in monthly_units if value is not None],
        "product_id bigint, category_id bigint, sale_month date, units bigint",
    )


def test_forecast_report_matches_hand_calculated_quarter(spark):
    series_df = make_monthly_series(spark, [34, 60, 22, 79, 68, 60])
    report = (
        demand.build_forecast_report(series_df, KEYS).orderBy("sale_month").collect()
    )
    assert [round(row.forecast, 2) for row in report] == [38.67, 53.67, 56.33]
    assert [round(row.abs_error, 2) for row in report] == [40.33, 14.33, 3.67]
    assert {(round(r.mae, 2), r.forecast_total, r.actual_total) for r in report} == {
        (19.44, 149, 207)
    }
    bias = demand.forecast_bias(demand.rolling_forecast(series_df, KEYS), KEYS).first()
    assert (bias.months_under, round(bias.shortfall_percent)) == (3, 28)


def test_monthly_demand_groups_by_name_fills_gaps_and_excludes_cutoff(spark, miniature):
    lines_df = sales_lines(*Shop(spark, miniature).sales_tables, "Jib")
    group_keys = ["product_name"]

    def get_filled_units(cutoff: date) -> list[int]:
        series_df = demand.fill_missing_months(
            demand.monthly_demand(lines_df, group_keys, cutoff), group_keys
        )
        return [units for _, units in rows(series_df, "sale_month", "units")]

    assert get_filled_units(date(2025, 5, 1)) == [6, 0, 0, 4]
    assert get_filled_units(date(2025, 4, 1)) == [6]


def test_rolling_forecast_is_null_for_short_history_and_reuses_last_window_after_series_ends(
    spark,
):
    series_df = make_monthly_series(spark, [6, None, None, 4], last=date(2025, 4, 1))
    months = [date(2025, month, 1) for month in (3, 4, 5, 6)]
    forecast_df = demand.rolling_forecast(series_df, KEYS, months)
    assert_same_rows(
        rows(forecast_df, "sale_month", "forecast", "actual"),
        list(zip(months, [None, 2.0, 4 / 3, 4 / 3], [0, 4, 0, 0])),
    )
    with pytest.raises(
        SparkRuntimeException, match="fewer than 3 months .* before 2025-03-01"
    ):
        demand.rolling_forecast(series_df, KEYS, months, strict=True).collect()


def test_bias_is_exactly_zero_when_errors_cancel(spark):
    forecast_df = demand.rolling_forecast(
        make_monthly_series(spark, [0, 1, 0, 0, 1, 0]), KEYS
    )
    assert rows(demand.forecast_bias(forecast_df, KEYS), "mean_error", "shortfall") == [
        (0.0, 0.0)
    ]


def test_forecast_total_rounds_half_to_even(spark):
    forecast_df = demand.rolling_forecast(
        make_monthly_series(spark, [2, 3, 9]), KEYS, TEST_MONTHS[-1:], window=2
    )
    assert rows(demand.compute_forecast_totals(forecast_df, KEYS, window=2)) == [
        (1, 2, 9)
    ]


@pytest.mark.parametrize(
    "model",
    [
        lambda series_df: demand.rolling_forecast(series_df, KEYS),
        forecast_models.seasonal_forecast,
        forecast_models.trend_forecast,
        forecast_models.smoothed_forecast,
    ],
    ids=["rolling", "seasonal", "trend", "smoothed"],
)
def test_forecast_has_no_lookahead_leakage(spark, model):
    history = random.Random(1).choices([None, 1, 5, 9], k=40) + [3]

    def forecast_through_february(feb_units: int, mar_units: int) -> list[tuple]:
        return rows(
            model(make_monthly_series(spark, [*history, feb_units, mar_units])),
            "sale_month",
            "forecast",
        )[:2]

    assert len(forecast_through_february(1, 1)) == 2
    assert forecast_through_february(1, 1) == forecast_through_february(500, -7)


def test_trend_forecast_extrapolates_linearly_and_clamps_at_zero(spark):
    forecast_df = forecast_models.trend_forecast(
        make_monthly_series(spark, [9, 7, 5, 3, None, None, None])
    )
    expected = list(zip(TEST_MONTHS, [-2.0] * 3, [1.0, 0.0, 0.0]))
    assert rows(forecast_df, "sale_month", "slope", "forecast") == expected


def test_smoothed_forecast_reproduces_pure_seasonality(spark):
    yearly_pattern = list(range(1, 13))
    forecast_df = forecast_models.smoothed_forecast(
        make_monthly_series(spark, yearly_pattern[7:] + yearly_pattern * 2 + [None] * 3)
    )
    expected = list(zip(TEST_MONTHS, [1.0, 2.0, 3.0]))
    assert_same_rows(rows(forecast_df, "sale_month", "forecast"), expected)


def test_backtest_breaks_ties_by_shortest_window(spark):
    backtest_df = forecast_models.backtest_windows(make_monthly_series(spark, [4] * 20))
    assert rows(
        backtest_df.where("is_best"), "window_months", "months_scored", "mae"
    ) == [(1, 5, 0.0)]


def test_forecast_report_accepts_months_window_and_name_and_publishes_series(
    spark, miniature, tmp_path
):
    report_df = jobs.demand_forecast_report(
        spark,
        miniature,
        [date(2025, 3, 15)],
        window=2,
        name="Line",
        output_dir=str(tmp_path),
    )
    assert rows(report_df) == [("Line", date(2025, 3, 1), 1.5, 3, 1.5, 1.5, 2, 3)]
    published_df = (
        Warehouse(spark, str(tmp_path)).read("demand_series").orderBy("sale_month")
    )
    assert [(row.units, row.phase) for row in published_df.collect()] == [
        (3, "train"),
        (0, "train"),
        (3, "test"),
    ]
