"""Identity resolution: link agent ids that belong to one person, so re-registrations are not counted as churn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.components import connected_components
from deedflow.operators.conform import dedup_agents
from deedflow.operators.joins import skew_aware_join
from deedflow.storage.scratch import materialize

# Common local parts of shared office email addresses, which do not identify a person.
OFFICE_MAILBOXES = ("accueil", "agence", "contact", "info")


def cluster_agent_ids(agents: DataFrame) -> DataFrame:
    """Cluster numeric ids that share an email address, directly or transitively.

    ``agents`` contains conformed agent rows, including duplicates. Each id is linked only to the smallest
    id for each of its addresses, so an address shared by n ids produces n edges instead of n squared.
    """
    pairs = materialize(
        agents.selectExpr(
            "bigint(agent_id) AS node", "IF(contains(email, '@'), email, NULL) AS email"
        )
        .filter("node IS NOT NULL")
        .distinct()
    )
    emails = pairs.filter("email IS NOT NULL")
    min_ids = (
        emails.groupBy("email")
        .agg(F.expr("IF(count(*) > 1, min(node), NULL) AS root"))
        .dropna()
    )
    roots = connected_components(
        skew_aware_join(emails, min_ids, "email", "inner", spread_by="node").drop(
            "email"
        )
    )

    ids = pairs.select("node").distinct()
    members = ids.join(roots, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS root"
    )
    cluster_sizes = roots.groupBy("root").agg(F.expr("count(*) + 1 AS cluster_size"))
    return skew_aware_join(
        members, cluster_sizes, "root", spread_by="node", counted=roots
    ).selectExpr(
        "string(node) AS agent_id",
        "string(root) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def compute_person_churn(
    agents: DataFrame, office_mailboxes: Sequence[str] = OFFICE_MAILBOXES
) -> DataFrame:
    """Compute id-level and person-level churn, grouped by the year each person first joined.

    ``agents`` contains conformed agent rows with ``row_no``. A person has churned only when all of
    their ids have. A returner is someone who joined under a new id after leaving all earlier ones,
    even if they later left again. Shared office addresses are not used to link ids.
    """
    is_office_email = F.substring_index("email", "@", 1).isin(list(office_mailboxes))
    clusters = cluster_agent_ids(
        agents.withColumn("email", F.when(~is_office_email, F.col("email")))
    )
    # There is one row per person and join date, so the number of distinct dates bounds each window partition.
    window_spec = "PARTITION BY cluster_id ORDER BY joined_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        dedup_agents(agents, "row_no")
        .join(clusters, "agent_id")
        .groupBy("cluster_id", F.expr("date(joined_at) AS joined_on"))
        .agg(
            F.expr("count(*) AS held"),
            F.expr("count(left_at) AS closed"),
            F.expr("max(coalesce(date(left_at), DATE '9999-12-31')) AS until"),
        )
        .selectExpr("*", f"joined_on >= max(until) OVER ({window_spec}) AS returned")
        .groupBy("cluster_id")
        .agg(
            F.expr("year(min(joined_on)) AS join_year"),
            F.expr("sum(held) AS held"),
            F.expr("sum(closed) AS closed"),
            F.expr("bool_or(returned) AS returned"),
        )
        .groupBy("join_year")
        .agg(
            F.expr("sum(held) AS ids"),
            F.expr("count(*) AS persons"),
            F.expr("count_if(returned) AS returners"),
            F.expr("sum(closed) / sum(held) AS id_churn_rate"),
            F.expr("count_if(closed = held) / count(*) AS person_churn_rate"),
        )
    )
