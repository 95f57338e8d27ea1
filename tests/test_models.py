"""Tests for model accuracy on held-out data and behaviour with insufficient training data."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, run_reference_sql
from tests.shop import period
from tests.tables import make_df, values
from tillhouse.catalogue import with_shared_relations
from tillhouse.mining import queries
from tillhouse.mining.categories import suggest_categories
from tillhouse.mining.forecast import forecast_revenue
from tillhouse.mining.recommend import GLOBAL_SHELF_WEIGHT, recommend
from tillhouse.mining.repeat import repeat_purchase_odds
from tillhouse.mining.segments import MEASURES, segment_customers

ORDERS_SCHEMA = (
    "branch_code string, customer_id bigint, sale_date date, line_amount decimal(14,2)"
)


@pytest.mark.parametrize(
    ("query", "learnt", "bounds", "sql"),
    [
        (
            queries.customer_segments,
            "segment",
            (0, 4),
            """
            SELECT branch_code, customer_id,
                   (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
                   count(DISTINCT sale_id) AS orders, sum(line_amount)::DECIMAL(20, 2) AS revenue
            FROM facts GROUP BY 1, 2
            """,
        ),
        (
            queries.predict_repeat_purchase,
            "probability",
            (0, 1),
            """
            SELECT branch_code, customer_id,
                   count(DISTINCT sale_id) FILTER (sale_date < '2025-10-01') AS orders,
                   bool_or(sale_date BETWEEN '2025-10-01' AND '2025-12-31') AS bought_again
            FROM facts GROUP BY 1, 2 HAVING orders > 0
            """,
        ),
    ],
    ids=["segments", "repeat_purchase"],
)
def test_observed_columns_match_sql_on_edge_cases(
    spark, awkward_dir, query, learnt, bounds, sql
):
    result_df = query(spark, awkward_dir)
    assert_matches_sql(result_df.drop(learnt), with_shared_relations(sql), awkward_dir)
    assert all(
        bounds[0] <= value <= bounds[1] for (value,) in values(result_df, learnt)
    )


def test_forecast_beats_the_baseline_on_held_out_weeks(spark, large_dir):
    forecast_df = queries.forecast_week_revenue(spark, large_dir)
    ((row_count, mismatch_count, baseline_error, forecast_error),) = run_reference_sql(
        large_dir,
        forecast_df,
        """
        SELECT count(*),
               count(*) FILTER (actual_revenue <> actual OR abs(baseline_revenue - base) > 1e-6),
               sum(abs(baseline_revenue - actual)), sum(abs(forecast_revenue - actual))
        FROM (
            SELECT result.*,
                   coalesce(sum(line_amount)
                            FILTER (sale_date - week_start_date BETWEEN 0 AND 6), 0) AS actual,
                   sum(line_amount) FILTER (DATE '2025-11-03' - sale_date BETWEEN 1 AND 56) / 8
                       AS base
            FROM result JOIN facts USING (branch_code) GROUP BY ALL
        )
        """,
    )
    assert row_count == 6 * 12 and mismatch_count == 0
    assert forecast_error < 0.75 * baseline_error


def test_forecast_scales_prior_year_seasonality_without_data_leakage(spark):
    monday = date(2025, 11, 3)
    sales = [
        ("west", -week, 100 if week > 30 else 200)
        for week in range(1, 70)
        if week != 51
    ]
    sales += [
        ("west", -51, 300),
        ("new", -1, 50),
        ("west", 0, 9999),
        ("later", 1, 9999),
    ]
    rows = [
        (code, 1, monday + timedelta(weeks=week), amount)
        for code, week, amount in sales
    ]
    assert values(
        forecast_revenue(make_df(spark, ORDERS_SCHEMA, rows), monday, weeks=2)
    ) == [
        ("new", "2025-11-03", "0.00", 6.25, 50.0),
        ("new", "2025-11-10", "0.00", 6.25, 150.0),
        ("west", "2025-11-03", "9999.00", 200.0, 200.0),
        ("west", "2025-11-10", "0.00", 200.0, 600.0),
    ]
    new_branch_df = make_df(
        spark, ORDERS_SCHEMA, [row for row in rows if row[0] == "new"]
    )
    assert values(
        forecast_revenue(new_branch_df, monday, weeks=1), "forecast_revenue"
    ) == [(6.25,)]


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, sample_dir
):
    customers = queries.customer_segments(spark, sample_dir).toArrow().to_pandas()
    features = np.log1p(customers[list(MEASURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.33 * (features**2).sum()


@pytest.mark.parametrize("orders", [[], [1, 1], [1, 1, 9]])
def test_fewer_distinct_customers_than_segments(spark, orders):
    schema = "recency_days int, orders bigint, revenue decimal(20,2)"
    result_df = segment_customers(
        make_df(spark, schema, [(3, count, "1.10") for count in orders])
    )
    assignments = set(values(result_df, "orders", "segment"))
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(orders))
    )


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    predictions = (
        queries.predict_repeat_purchase(spark, large_dir).toArrow().to_pandas()
    )
    is_repeat = predictions.bought_again
    ranks = predictions.probability.rank()
    roc_auc = (ranks[is_repeat].mean() - (is_repeat.sum() + 1) / 2) / (~is_repeat).sum()
    assert roc_auc >= 0.8
    assert abs(predictions.probability.mean() - is_repeat.mean()) <= 0.1


def test_repeat_purchase_probabilities_do_not_depend_on_future_sales(spark):
    quarter = period("2025-10-01", "2025-12-31")
    past_sales = [
        (1, "2025-01-01"),
        (1, "2025-09-30"),
        (2, "2025-02-01"),
        (3, "2025-08-01"),
    ]
    future_sales = [(2, "2025-10-01"), (3, "2026-01-01"), (4, "2025-12-31")]

    def predict(sales):
        orders_df = make_df(
            spark, ORDERS_SCHEMA, [("west", *sale, "1") for sale in sales]
        )
        return values(repeat_purchase_odds(orders_df, quarter).drop("branch_code"))

    past_only = predict(past_sales)
    with_future = predict(past_sales + future_sales)
    assert [row[:3] for row in with_future] == [
        (1, 2, False),
        (2, 1, True),
        (3, 1, False),
    ]
    assert [row[3] for row in with_future] == pytest.approx(
        [row[3] for row in past_only]
    )
    assert predict(past_sales[3:]) == [(3, 1, False, 0.5)]


def test_suggested_categories_match_held_out_links(spark, large_dir):
    suggestions_df = queries.suggest_product_category(spark, large_dir)
    ((invalid_count, evaluated_count, hit_rate),) = run_reference_sql(
        large_dir,
        suggestions_df,
        """
        SELECT count(*) FILTER (was_linked = (confidence BETWEEN 0 AND 1 IS TRUE)),
               count(is_hit), avg(is_hit::INT)
        FROM (
            SELECT bool_or(links.modifieddate < '2025-07-01') IS TRUE AS was_linked,
                   bool_or(links.category_name = result.category_name) AS is_hit, confidence
            FROM branch_product
            LEFT JOIN links USING (branch_code, product_id)
            LEFT JOIN result USING (branch_code, product_id)
            GROUP BY branch_code, product_id, confidence
        )
        """,
    )
    assert invalid_count == 0 and evaluated_count >= 500 and hit_rate >= 0.75


def test_empty_and_unknown_names_get_majority_category_or_null_without_training_data(
    spark,
):
    schema = "branch_code string, product_id bigint, product_name string"
    examples = [
        ("Red tea", "Tea"),
        ("Green tea", "Tea"),
        *[(f"Pen {n}", "Pens") for n in range(3)],
    ]
    rows = [
        ("east", product_id, *example) for product_id, example in enumerate(examples)
    ]
    links_df = make_df(spark, f"{schema}, category_name string", rows)
    products_df = make_df(
        spark, schema, [("west", 0, "TEA, black"), ("west", 1, ""), ("west", 2, "🙂 x")]
    )

    suggested = values(
        suggest_categories(products_df, links_df), "product_id", "category_name"
    )
    assert suggested == [(0, "Tea"), (1, "Pens"), (2, "Pens")]
    untrained_df = suggest_categories(products_df, links_df.limit(0))
    assert values(untrained_df, "category_name", "confidence") == [(None, None)] * 3


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, large_dir):
    recommendations_df = queries.recommend_products(spark, large_dir)
    ((row_count, valid_count, expected_count, hits, baseline_hits),) = (
        run_reference_sql(
            large_dir,
            recommendations_df,
            """
        WITH bought AS (
            SELECT branch_code, customer_id, product_id, min(sale_date) < '2025-10-01' AS is_known
            FROM facts GROUP BY ALL
        ), popular AS (
            SELECT branch_code, product_id, count(*) AS buyers
            FROM bought WHERE is_known GROUP BY ALL
        ), candidates AS (
            SELECT branch_code, customer_id, product_id, is_known IS FALSE AS is_hit,
                   row_number() OVER (PARTITION BY branch_code, customer_id
                                      ORDER BY buyers DESC, product_id) AS rank
            FROM (SELECT DISTINCT branch_code, customer_id FROM bought WHERE is_known)
            JOIN popular USING (branch_code)
            LEFT JOIN bought USING (branch_code, customer_id, product_id)
            WHERE is_known IS NOT TRUE
        )
        SELECT (SELECT count(*) FROM result),
               count(DISTINCT (branch_code, customer_id, position)) FILTER (position <= 10),
               count(*) FILTER (rank <= 10), count(position) FILTER (is_hit),
               count(*) FILTER (is_hit AND rank <= 10)
        FROM candidates LEFT JOIN result USING (branch_code, customer_id, product_id)
        """,
        )
    )
    assert row_count == valid_count == expected_count
    assert hits > 1.25 * baseline_hits


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    purchases = {1: range(3000), 2: range(2998), 3: [*range(1, 2995)]}
    rows = [
        ("west", customer, item)
        for customer, items in purchases.items()
        for item in items
    ]
    facts_df = make_df(
        spark, "branch_code string, customer_id bigint, product_id bigint", rows
    )
    links_df = make_df(
        spark, "branch_code string, product_id bigint, category_id bigint", []
    )
    assert values(recommend(facts_df, links_df, count=3).drop("branch_code")) == [
        (2, 1, 2998),
        (2, 2, 2999),
        (3, 1, 0),
        (3, 2, 2995),
        (3, 3, 2996),
    ]


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    categories = {
        item: rng.sample(range(7), rng.choice([0, 1, 2, 4])) for item in range(200)
    }
    weights = [1 / (item + 5) for item in categories]
    purchases = {
        n: set(rng.choices(list(categories), weights, k=1 + n)) for n in range(80)
    }
    base_counts = Counter(item for items in purchases.values() for item in items)
    # This customer bought a category's top products, but its less popular ones still score best.
    purchases[99] = set(
        [item for item, _ in base_counts.most_common() if 0 in categories[item]][:25]
    )
    buyer_counts = base_counts + Counter(purchases[99])

    def get_top_products(items):
        category_affinity = {
            category: sum(
                1 / len(categories[item])
                for item in items
                if category in categories[item]
            )
            / sum(
                count
                for item, count in buyer_counts.items()
                if category in categories[item]
            )
            for category in range(7)
        }

        def score(item):
            affinity = max(map(category_affinity.get, categories[item]), default=0)
            return (
                affinity + GLOBAL_SHELF_WEIGHT / buyer_counts.total()
            ) * buyer_counts[item]

        return sorted(
            buyer_counts.keys() - items, key=lambda item: (-score(item), item)
        )[:10]

    def make_pairs_df(items_by_key, schema):
        pairs = [
            ("west", key, item) for key, items in items_by_key.items() for item in items
        ]
        return make_df(spark, f"branch_code string, {schema}", pairs)

    facts_df = make_pairs_df(purchases, "customer_id bigint, product_id bigint")
    links_df = make_pairs_df(categories, "product_id bigint, category_id bigint")
    assert values(recommend(facts_df, links_df).drop("branch_code")) == [
        (customer, *ranked_item)
        for customer in purchases
        for ranked_item in enumerate(get_top_products(purchases[customer]), 1)
    ]
