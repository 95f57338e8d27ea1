"""Identity resolution: find customer records, in any branch, that may refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
)

from tillhouse.functions.text import name_key
from tillhouse.model.branch import CUSTOMER_KEY
from tillhouse.operators.components import connected_components
from tillhouse.operators.groups import with_group_totals
from tillhouse.storage.scratch import materialize


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Cluster customers that share a ``rowguid`` or a non-empty name key, directly or transitively.

    Each record is linked only to the lowest node id with the same match key, so the edge count
    stays linear even when millions of records share a placeholder name.
    """
    nodes = materialize(
        customers.select(
            *CUSTOMER_KEY,
            "rowguid",
            nullif(name_key("customer_name"), lit("")).alias("name_key"),
            monotonically_increasing_id().alias("node"),
        )
    )
    match_keys = nodes.selectExpr(
        "node", "posexplode(array(rowguid, name_key)) AS (kind, clue)"
    )
    shared_keys = with_group_totals(
        match_keys.filter("clue IS NOT NULL"),
        ["kind", "clue"],
        F.min("node").alias("first"),
        count("*").alias("holders"),
        spread_by=["node"],
    ).filter("holders > 1")
    components = connected_components(shared_keys.selectExpr("first AS a", "node AS b"))

    members = nodes.join(components, "node", "left")
    members = materialize(
        members.selectExpr(*CUSTOMER_KEY, "nvl(component, node) AS component")
    )
    clusters = with_group_totals(
        members,
        ["component"],
        F.min(struct(*CUSTOMER_KEY)).alias("first"),
        count("*").alias("cluster_size"),
        size(collect_set("branch_code")).cast("bigint").alias("branch_count"),
        spread_by=CUSTOMER_KEY,
    )
    return clusters.selectExpr(
        *CUSTOMER_KEY,
        "first.branch_code AS cluster_branch",
        "first.customer_id AS cluster_customer_id",
        "cluster_size",
        "branch_count",
    )
