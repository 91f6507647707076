"""Connected components of companies linked directly or transitively by a shared owner email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, trim, when

from duewatch.operators.joins import lookup_join
from duewatch.operators.profiles import get_company_accounts
from duewatch.sources.scratch import checkpoint


def build_owner_groups(accounts_df: DataFrame, defaulted_df: DataFrame) -> DataFrame:
    """Return each company's group ID, group size and number of group members in ``defaulted_df``."""
    email = lower(trim("email_dono"))
    company_emails_df = checkpoint(
        get_company_accounts(accounts_df)
        .select("company_id", when(email.contains("@"), email).alias("address"))
        .distinct()
    )
    # Link companies sharing an email to their minimum company ID to avoid generating all pairs.
    shared_emails_df = (
        company_emails_df.dropna()
        .groupBy("address")
        .agg(F.min("company_id").alias("low"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    edges_df = lookup_join(company_emails_df, shared_emails_df, ["address"]).select(
        col("company_id").alias("high"), "low"
    )
    roots_df = connected_components(edges_df).toDF("company_id", "root")
    members_df = checkpoint(
        company_emails_df.select("company_id")
        .distinct()
        .join(roots_df, "company_id", "left")
        .join(defaulted_df.withColumn("defaulted", lit(1)), "company_id", "left")
        .select(
            "company_id", coalesce("root", "company_id").alias("group_id"), "defaulted"
        )
    )
    groups_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_size"), count("defaulted").alias("n_defaulted")
    )
    return lookup_join(members_df, groups_df, ["group_id"]).select(
        "company_id", *groups_df.columns
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Edges (``high``, ``low``) must satisfy high >= low. Roots have no row of their own in the output.
    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014): the edge count
    never grows, and a chain of n nodes takes about log n iterations.
    """
    edges_df = checkpoint(edges_df.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    )
    joined_df = lookup_join(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined_df = lookup_join(edges_df, min_neighbours_df, ["high"])
    return checkpoint(
        joined_df.select(node.alias("high"), col("smallest").alias("low")).distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, 1, low, 0) AS (node, points_down)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("down"), count("*").alias("n")
    )
    return degrees_df.where((col("down") == 1) & (col("n") > 1)).isEmpty()
