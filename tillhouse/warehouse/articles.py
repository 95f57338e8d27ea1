"""A chain-wide article dimension and a weekly sales mart per article.

Product ids are local to each branch. Products whose names match, ignoring ASCII whitespace, map to
the same article regardless of price. A product without a name gets its own article.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    count_distinct,
    lit,
    nullif,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.functions.dates import week_start
from tillhouse.functions.text import name_key
from tillhouse.model.branch import (
    BRANCH_PRODUCT,
    BRANCH_SALE_ITEM,
    CUSTOMER_KEY,
    PRODUCT_KEY,
)
from tillhouse.model.table import (
    ID,
    TOTAL_AMOUNT,
    TOTAL_QUANTITY,
    ForeignKey,
    Table,
    TableSource,
)
from tillhouse.operators.groups import NUM_SALT_BUCKETS
from tillhouse.plans.sales import known_sale_lines
from tillhouse.storage.store import TableStore

DIM_ARTICLE = Table(
    "dim_article",
    {
        "article_key": ID,
        "match_name": "string",
        "article_branch": "string",
        "article_product_id": ID,
        "article_name": "string",
        "product_count": "bigint",
    },
    key=("match_name",),
    surrogate="article_key",
)
PRODUCT_ARTICLE = Table(
    "product_article",
    {"branch_code": "string", "product_id": ID, "article_key": ID},
    key=tuple(PRODUCT_KEY),
    foreign_keys=(ForeignKey(("article_key",), DIM_ARTICLE),),
)
ARTICLE_WEEK_SALES = Table(
    "fact_article_week_sales",
    {
        "article_key": ID,
        "week_start_date": "date",
        "revenue_total": TOTAL_AMOUNT,
        "items_qty_total": TOTAL_QUANTITY,
        **dict.fromkeys(
            ("branches_count", "orders_count", "customers_count"), "bigint"
        ),
    },
    key=("article_key", "week_start_date"),
    foreign_keys=PRODUCT_ARTICLE.foreign_keys,
)
ARTICLE_TABLES = (DIM_ARTICLE, PRODUCT_ARTICLE, ARTICLE_WEEK_SALES)

# There are nearly as many groups as lines, and a group is many times larger in memory than in
# shuffle data. Partitions are therefore sized by row count, whereas Spark would use shuffle bytes.
LINES_PER_TASK = 250_000


def build_article_mart(source: TableSource, store: TableStore) -> dict[Table, int]:
    """Atomically rebuild ``ARTICLE_TABLES``, preserving article keys, and return the row counts."""
    # Normalized names contain no spaces, so they cannot collide with this space-separated fallback.
    fallback_name = concat_ws(" ", *PRODUCT_KEY)
    match_name = coalesce(nullif(name_key("product_name"), lit("")), fallback_name)
    products = source.read(BRANCH_PRODUCT).withColumn("match_name", match_name)
    with store.change() as txn:
        existing_keys = txn.read(DIM_ARTICLE).select("match_name", "article_key")
        txn.replace(
            DIM_ARTICLE,
            _build_articles(products).join(existing_keys, "match_name", "left"),
        )
        txn.replace(PRODUCT_ARTICLE, products.join(txn.read(DIM_ARTICLE), "match_name"))
        lines = known_sale_lines(source).join(txn.read(PRODUCT_ARTICLE), PRODUCT_KEY)
        txn.replace(
            ARTICLE_WEEK_SALES,
            _aggregate_weekly_sales(lines, source.read(BRANCH_SALE_ITEM).count()),
        )
    return {table: txn.row_count(table) for table in ARTICLE_TABLES}


def read_article_mart(source: TableSource) -> DataFrame:
    """Return the weekly sales per article. Each article is named after its first product."""
    weekly_sales = source.read(DIM_ARTICLE).join(
        source.read(ARTICLE_WEEK_SALES), "article_key"
    )
    return weekly_sales.drop("article_key", "match_name")


def _build_articles(products: DataFrame) -> DataFrame:
    first_product = F.min(struct(*PRODUCT_KEY, "product_name")).alias("first")
    articles = products.groupBy("match_name").agg(
        first_product, count("*").alias("product_count")
    )
    return articles.select("match_name", "first.*", "product_count").toDF(
        *DIM_ARTICLE.columns[1:]
    )


def _aggregate_weekly_sales(lines: DataFrame, line_count: int) -> DataFrame:
    """Aggregate by article and week, counting distinct orders, customers and branches in stages.

    Each count is additive in the next stage, as a sale has one customer and a customer one branch.
    Salting on the counted column reduces skew from best sellers, even within a walk-in customer.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(line_count / LINES_PER_TASK), parallelism)
    df = lines.withColumn("week_start_date", week_start("sale_date"))
    sum_columns = ["revenue_total", "items_qty_total"]
    df = df.withColumnsRenamed(dict(zip(("line_amount", "quantity"), sum_columns)))
    for extra_keys, distinct_column, count_column in (
        ([*CUSTOMER_KEY, "salt"], "sale_id", "orders_count"),
        (["branch_code", "salt"], "customer_id", "customers_count"),
        ([], "branch_code", "branches_count"),
    ):
        group_keys = [*ARTICLE_WEEK_SALES.key, *extra_keys]
        salted_df = df.withColumn(
            "salt", pmod(xxhash64(distinct_column), lit(NUM_SALT_BUCKETS))
        )
        groups = salted_df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        sums = [F.sum(column).alias(column) for column in sum_columns]
        df = groups.agg(*sums, count_distinct(distinct_column).alias(count_column))
        sum_columns.append(count_column)
    return df
