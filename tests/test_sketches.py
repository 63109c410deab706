"""Compare approximate results with exact counts and ranks."""

import pandas as pd
import pytest

from candlemill.operators.ticks import estimate_feed_coverage
from candlemill.plans.audits import approx_feature_quantiles
from candlemill.plans.ticks import approx_feed_coverage, approx_tick_delay
from tests.builders import make_input_df, hour
from tests.comparison import assert_same_rows, defined

RANK_TOLERANCE = 0.002


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, values, probability):
    epsilon = 1e-9 * max(1, abs(estimate))
    assert (values < estimate - epsilon).mean() <= probability + RANK_TOLERANCE
    assert (values <= estimate + epsilon).mean() >= probability - RANK_TOLERANCE


def test_feature_quantiles(spark, folder):
    features_pdf = defined("feature_table_build", folder).to_pandas()
    rows = approx_feature_quantiles(spark, folder).collect()
    assert len({(row.feature_name, row.pct) for row in rows}) == len(rows) == 105
    for row in rows:
        values = features_pdf[row.feature_name].dropna()
        assert (row.value_count, row.null_count) == (
            len(values),
            len(features_pdf) - len(values),
        )
        assert_is_quantile(row.estimate, values, row.pct / 100)


def test_tick_delays(spark, folder):
    ticks_pdf = defined("valid_ticks", folder).to_pandas()
    delays_by_symbol = (
        (ticks_pdf.received_at - ticks_pdf.ts)
        .dt.total_seconds()
        .groupby(ticks_pdf.symbol)
    )
    rows = approx_tick_delay(spark, folder).collect()
    assert len(rows) == delays_by_symbol.ngroups
    for row in rows:
        delays = delays_by_symbol.get_group(row.symbol)
        assert (row.tick_count, row.too_late_count) == (
            len(delays),
            (delays > 7200).sum(),
        )
        assert row.max_delay == pytest.approx(delays.max())
        for percentile in (50, 95, 99):
            assert_is_quantile(row[f"p{percentile}_delay"], delays, percentile / 100)


def test_feed_coverage(spark, folder):
    ticks_pdf = defined("valid_ticks", folder).to_pandas()
    delivered_ids = pd.read_parquet(f"{folder}/ticks.parquet").tick_id
    hours = ticks_pdf.ts.dt.floor("h")
    coverage_pdf = approx_feed_coverage(spark, folder).toArrow().to_pandas()
    assert sorted(coverage_pdf.hour_start) == sorted(set(hours))
    for row in coverage_pdf.itertuples():
        hour_pdf = ticks_pdf[hours == row.hour_start]
        trailing_24h_pdf = ticks_pdf[
            hours.between(row.hour_start - pd.Timedelta(hours=23), row.hour_start)
        ]
        assert row.delivered_rows == delivered_ids.isin(hour_pdf.tick_id).sum()
        assert (
            row.trade_estimate,
            row.symbol_estimate,
            row.symbol_estimate_24h,
        ) == pytest.approx(
            (
                len(hour_pdf),
                hour_pdf.symbol.nunique(),
                trailing_24h_pdf.symbol.nunique(),
            ),
            rel=0.05,
            abs=2,
        )


def test_coverage_estimates_ignore_duplicates_and_row_order(spark):
    rows = [(i, f"S{i % 2500}", hour(0), 1.0, 1.0, hour(0)) for i in range(6000)]
    unique_df = make_input_df(spark, "ticks", rows).coalesce(1)
    duplicated_df = make_input_df(spark, "ticks", rows[::-1] + rows[::3]).repartition(2)
    baseline_df, actual_df = (
        estimate_feed_coverage(df).drop("delivered_rows")
        for df in (unique_df, duplicated_df)
    )
    assert_same_rows(baseline_df, actual_df)
    assert baseline_df.first()[1:] == pytest.approx((6000, 2500, 2500), rel=0.05)
