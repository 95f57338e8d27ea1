"""Test approximate reports against exact results on the largest sample and on edge-case data."""

import pytest

from tests.comparison import run_reference_sql
from tillhouse.reports import queries


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_customer_estimates_are_within_tolerance_and_line_counts_are_exact(
    spark, data_dir
):
    estimates_df = queries.approx_customers_rollup(spark, data_dir)
    rows = run_reference_sql(
        data_dir,
        estimates_df,
        """
        SELECT line_count, lines, customers_estimate, customers
        FROM (
            SELECT branch_code, period, date_trunc(period, sale_date)::DATE AS period_start,
                   count(*) AS lines, count(DISTINCT customer_id) AS customers
            FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM facts)
            GROUP BY ALL
        ) FULL JOIN result USING (branch_code, period, period_start)
        """,
    )
    assert len(rows) == estimates_df.count() > 0
    for line_count, expected_line_count, estimate, customer_count in rows:
        assert line_count == expected_line_count
        assert estimate >= 1 and abs(estimate - customer_count) <= max(
            0.05 * customer_count, 2
        )


def test_quantiles_are_actual_order_totals_within_rank_tolerance(spark, data_dir):
    estimates_df = queries.approx_check_quantiles(spark, data_dir)
    rows = run_reference_sql(
        data_dir,
        estimates_df,
        """
        SELECT orders, [p50, p90, p99], checks
        FROM (
            SELECT branch_code, year(sale_date) AS year, month(sale_date) AS month,
                   list(amount ORDER BY amount) AS checks
            FROM (SELECT branch_code, sale_id, sale_date, sum(line_amount) AS amount
                  FROM facts GROUP BY ALL)
            GROUP BY ALL
        ) FULL JOIN result USING (branch_code, year, month)
        """,
    )
    assert len(rows) == estimates_df.count() > 0
    for order_count, quantiles, order_totals in rows:
        assert order_count == len(order_totals) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, total in enumerate(order_totals, start=1)
                if total == estimate
            ]
            assert (
                min(abs(rank - probability * order_count) for rank in ranks)
                <= 0.01 * order_count + 1
            )
