"""Identity resolution: find the user ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.ids import id_sort_key
from studytrail.functions.text import ascii_lower
from studytrail.operators.components import connected_components
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.skew import with_group_stats
from studytrail.sources.snapshots import scan_snapshot


def build_identity_edges(logins: DataFrame) -> DataFrame:
    """Build an edge from each user to the minimum user id with the same SIS id or login name.

    This needs only one edge per user and identifier, however many users share the identifier.
    """
    identifiers = (
        drop_null_keys(logins, ["user_id"])
        .select(
            "user_id",
            F.trim("sis_user_id").alias("sis"),
            ascii_lower(F.trim("unique_name")).alias("login"),
        )
        .unpivot("user_id", ["sis", "login"], "kind", "identifier")
        .filter(F.col("identifier") != "")
    )
    shared_identifiers = with_group_stats(
        identifiers,
        ["kind", "identifier"],
        [F.min("user_id").alias("least_user"), F.max("user_id").alias("greatest_user")],
        spread_by=["user_id"],
        refine=lambda groups: groups.filter(
            F.col("least_user") < F.col("greatest_user")
        ),
    )
    return shared_identifiers.select("user_id", "least_user")


def identity_clusters(logins: DataFrame) -> DataFrame:
    """Label each user with the minimum user id and the size of their connected component."""
    components = connected_components(build_identity_edges(logins)).toDF(
        "user_id", "component"
    )
    users = drop_null_keys(logins, ["user_id"]).select("user_id").distinct()
    members = users.join(components, "user_id", "left").withColumn(
        "component", F.coalesce("component", "user_id")
    )
    min_user_id = F.min(id_sort_key("user_id"))["id"]
    cluster_size = F.count("*")
    agg_exprs = [min_user_id.alias("cluster_id"), cluster_size.alias("cluster_size")]
    return with_group_stats(
        members, ["component"], agg_exprs, spread_by=["user_id"]
    ).drop("component")


def duplicate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the user ids that are transitively linked by shared SIS ids or login names.

    Matching ignores leading and trailing spaces, and ASCII case in login names. Each cluster is
    identified by its minimum user id.
    """
    return identity_clusters(scan_snapshot(spark, data_dir, "pseudonym_dim"))
