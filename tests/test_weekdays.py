from datetime import date

from tests.support import assert_same_rows, rows
from tillwise.operators import weekdays
from tillwise.plans.shop import Shop


def test_zero_sales_days_lower_mean_and_change_ranking(spark, miniature):
    orders_df = Shop(spark, miniature).orders
    calendar_df = weekdays.build_calendar_dimension(
        orders_df, start=date(2025, 1, 6), end=date(2025, 1, 19)
    )
    filled_df = weekdays.fill_daily_sales(calendar_df, weekdays.daily_sales(orders_df))
    report_df = weekdays.compute_weekday_bias(filled_df)
    assert_same_rows(
        rows(
            report_df,
            "weekday_name",
            "mean_revenue",
            "biased_mean",
            "rank_no",
            "biased_rank",
        ),
        [
            ("Segunda", 125.015, 250.03, 6, 2),
            ("Terça", 25.0, 50.0, 5, 1),
            ("Quarta", 0.0, None, 1, 4),
            ("Quinta", 0.0, None, 2, 5),
            ("Sexta", 0.0, None, 3, 6),
            ("Sábado", 0.0, None, 4, 7),
            ("Domingo", 450.0, 900.0, 7, 3),
        ],
    )


def test_calendar_is_empty_when_end_precedes_start(spark, miniature):
    orders_df = Shop(spark, miniature).orders
    assert weekdays.build_calendar_dimension(orders_df, end=date(2024, 1, 1)).isEmpty()
