"""Entry points that run the mining jobs on the tables in a data folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.defaults import FORECAST_FROM, HELD_OUT_QUARTER, LINK_CUTOFF
from tillhouse.mining.baskets import (
    find_affinity_groups,
    mine_frequent_itemsets,
    mine_pair_rules,
)
from tillhouse.mining.categories import suggest_categories
from tillhouse.mining.forecast import forecast_revenue
from tillhouse.mining.identity import cluster_identities
from tillhouse.mining.recommend import recommend
from tillhouse.mining.repeat import repeat_purchase_odds
from tillhouse.mining.segments import segment_customers
from tillhouse.model.branch import BRANCH_CUSTOMER, BRANCH_PRODUCT
from tillhouse.model.period import Period
from tillhouse.plans.sales import (
    valid_category_links,
    sale_baskets,
    sale_facts,
    sale_orders,
)
from tillhouse.reports.customers import customer_activity
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage.scratch import materialize


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share at least three baskets, with confidence and lift."""
    return mine_pair_rules(_load_baskets(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products as bundle candidates."""
    return mine_frequent_itemsets(_load_baskets(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sold product to a group of products connected by co-purchases."""
    return find_affinity_groups(_load_baskets(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records that may refer to the same person."""
    return cluster_identities(DataFolder(spark, data_dir).read(BRANCH_CUSTOMER))


def forecast_week_revenue(
    spark: SparkSession, data_dir: str, first_monday: date = FORECAST_FROM
) -> DataFrame:
    """Forecast twelve weeks of revenue per branch, alongside a flat baseline and actuals."""
    return forecast_revenue(sale_orders(DataFolder(spark, data_dir)), first_monday)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value and assign one of five segments."""
    return segment_customers(
        customer_activity(sale_orders(DataFolder(spark, data_dir)))
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, period: Period = HELD_OUT_QUARTER
) -> DataFrame:
    """Return each prior buyer's probability of purchasing in ``period`` and the actual outcome."""
    return repeat_purchase_odds(sale_orders(DataFolder(spark, data_dir)), period)


def suggest_product_category(
    spark: SparkSession, data_dir: str, cutoff: datetime = LINK_CUTOFF
) -> DataFrame:
    """Suggest a category for each product that had none at ``cutoff``, training on the rest."""
    source = DataFolder(spark, data_dir)
    training_links = valid_category_links(source).filter(col("modifieddate") < cutoff)
    return suggest_categories(source.read(BRANCH_PRODUCT), training_links)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_QUARTER.start
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on sales before ``cutoff``."""
    source = DataFolder(spark, data_dir)
    facts = sale_facts(source).filter(col("sale_date") < cutoff)
    return recommend(facts, valid_category_links(source))


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(sale_baskets(DataFolder(spark, data_dir)))
