"""Star schema lookups from source ids to surrogate keys, and back to ids and names.

The branch dimension has only one row per branch, so it is broadcast. Spark chooses the other join
strategies from size statistics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    date_add,
    explode,
    lit,
)

from tillhouse.functions.dates import year_month_key, week_start
from tillhouse.model.period import Period
from tillhouse.model.table import AMOUNT, PRICE, Table, TableSource
from tillhouse.model.warehouse import (
    BRIDGE,
    DIM_BRANCH,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT,
)

BRANCH_WEEK_KEY = ["branch_key", "week_start_date"]

# Fact columns with the source branch's natural keys instead of surrogate keys.
FACT_COLUMNS = [
    "branch_code",
    "sale_id",
    "sale_item_id",
    "full_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "list_price",
    "line_amount",
]


def with_branch_key(
    df: DataFrame, warehouse: TableSource, how: str = "inner"
) -> DataFrame:
    """Add ``branch_key`` by looking up each row's ``branch_code``."""
    return df.join(broadcast(warehouse.read(DIM_BRANCH)), "branch_code", how)


def with_branch_code(df: DataFrame, warehouse: TableSource) -> DataFrame:
    """Add ``branch_code`` by looking up each row's ``branch_key``."""
    return df.join(broadcast(warehouse.read(DIM_BRANCH)), "branch_key")


def with_date_key(df: DataFrame, warehouse: TableSource) -> DataFrame:
    """Add ``date_key`` and ``sale_month`` by looking up each row's ``sale_date``."""
    return df.join(_read_sale_dates(warehouse), "sale_date")


def with_sale_date(facts: DataFrame, warehouse: TableSource) -> DataFrame:
    """Add ``sale_date`` to each fact row.

    The month is part of the join key, so Spark can use any downstream date filter to prune the
    fact table's month partitions.
    """
    return facts.join(_read_sale_dates(warehouse), ["date_key", "sale_month"])


def read_facts_for_weeks(warehouse: TableSource, weeks: DataFrame) -> DataFrame:
    """Read facts, with ``sale_date``, for each ``branch_key`` and ``week_start_date`` in ``weeks``.

    Only month partitions that overlap those weeks are read, each filtered to the relevant branches.
    """
    boundary_months = array(
        *(year_month_key(date_add("week_start_date", days)) for days in (0, 6))
    )
    branch_months = weeks.select("branch_key", explode(boundary_months).alias("month"))
    predicate = lit(False)
    for branch_key, months in (
        branch_months.groupBy("branch_key").agg(collect_set("month")).collect()
    ):
        predicate |= (col("branch_key") == branch_key) & col("sale_month").isin(months)
    facts = with_sale_date(warehouse.read(FACT).filter(predicate), warehouse)
    facts = facts.withColumn("week_start_date", week_start("sale_date"))
    return facts.join(weeks, BRANCH_WEEK_KEY, "left_semi")


def distinct_branch_weeks(facts: DataFrame) -> DataFrame:
    """Return the distinct ``branch_key`` and ``week_start_date`` pairs. Requires ``sale_date``."""
    return facts.select(
        "branch_key", week_start("sale_date").alias("week_start_date")
    ).distinct()


def with_surrogate_key(
    df: DataFrame, warehouse: TableSource, dimension: Table, *attributes: str
) -> DataFrame:
    """Add the surrogate key and ``attributes`` from ``dimension``, joining on branch and id."""
    members = warehouse.read(dimension).select(
        *dimension.key, dimension.surrogate, *attributes
    )
    return df.join(members, list(dimension.key))


def with_dimension_attributes(
    df: DataFrame, warehouse: TableSource, *dimensions: Table
) -> DataFrame:
    """Add each dimension's source id and attributes, joining on its surrogate key."""
    for dimension in dimensions:
        missing_cols = [
            column for column in dimension.columns if column not in df.columns
        ]
        members = warehouse.read(dimension).select(dimension.surrogate, *missing_cols)
        df = df.join(members, dimension.surrogate)
    return df


def denormalize_facts(
    warehouse: TableSource, facts: DataFrame | None = None
) -> DataFrame:
    """Add the branch code, date, source ids and names to ``facts`` (default: all facts)."""
    facts = warehouse.read(FACT) if facts is None else facts.select(*FACT.columns)
    enriched = with_dimension_attributes(facts, warehouse, DIM_CUSTOMER, DIM_PRODUCT)
    denormalized = with_sale_date(with_branch_code(enriched, warehouse), warehouse)
    return denormalized.withColumnRenamed("sale_date", "full_date")


def aggregate_facts_to_orders(
    warehouse: TableSource, facts: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``facts`` (default: all facts) to one row per sale, the grain used by reports.

    The warehouse stores no headers, so ``total_amount`` is the sum of the lines. Lines loaded at
    different times can differ in customer and date; each combination becomes a separate order.
    """
    facts = with_sale_date(warehouse.read(FACT), warehouse) if facts is None else facts
    orders = facts.groupBy("branch_key", "sale_id", "sale_date", "customer_key").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("line_amount"),
        F.sum("line_amount").cast(AMOUNT).alias("total_amount"),
    )
    customers = warehouse.read(DIM_CUSTOMER).drop("customer_name")
    return with_branch_code(
        orders.join(customers, ["customer_key", "branch_key"]), warehouse
    )


def denormalize_links(warehouse: TableSource) -> DataFrame:
    """Return the bridge table with the branch, ids and names of its products and categories."""
    return with_dimension_attributes(
        warehouse.read(BRIDGE), warehouse, DIM_PRODUCT, DIM_CATEGORY
    )


def list_dimension_members(warehouse: TableSource, dimension: Table) -> DataFrame:
    """Return the customer, product or category dimension in a schema common to all three."""
    entity = dimension.name.removeprefix("dim_")
    price_expr = "list_price" if "list_price" in dimension.types else "NULL"
    return with_branch_code(warehouse.read(dimension), warehouse).selectExpr(
        f"'{entity}' AS dimension",
        f"{dimension.surrogate} AS surrogate_key",
        "branch_key",
        "branch_code",
        f"{entity}_id AS source_id",
        f"{entity}_name AS name",
        f"CAST({price_expr} AS {PRICE}) AS list_price",
    )


def read_facts_for_period(
    warehouse: TableSource, branch_key: int, period: Period
) -> DataFrame:
    """Read one branch's facts whose ``sale_date`` is in ``period``."""
    facts = warehouse.read(FACT).filter(col("branch_key") == branch_key)
    return with_sale_date(facts, warehouse).filter(period.contains("sale_date"))


def _read_sale_dates(warehouse: TableSource) -> DataFrame:
    return warehouse.read(DIM_DATE).select(
        "date_key",
        col("full_date").alias("sale_date"),
        year_month_key("full_date").alias("sale_month"),
    )
