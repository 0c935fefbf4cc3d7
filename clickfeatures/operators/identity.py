"""Identity clusters: user ids linked through shared clients.

Connected components of the bipartite graph (user ids, clients), found by
iterative minimum-label propagation on DataFrames.  Every round is a pair of
aggregates (minimum label per client, then per user) plus a pointer jump that
lets labels skip ahead along chains; each round's labels are stored in the
shared checkpoint folder so lineage never grows with the number of rounds.
A client shared by very many users is one aggregate group, combined map-side,
so no task holds its users together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.schema import CLIENT, USER
from clickfeatures.session import materialize


def user_client_edges(logs: DataFrame) -> DataFrame:
    """Distinct (user id, client) pairs with both present."""
    return logs.where(F.col(USER).isNotNull() & F.col(CLIENT).isNotNull()).select(USER, CLIENT).distinct()


def connected_users(logs: DataFrame) -> DataFrame:
    """Per user id: the smallest user id of its component and the component size.

    Rounds continue until no label changes, so the result is always the exact
    components; pointer jumping keeps the number of rounds near the logarithm
    of the longest chain of shared clients.
    """
    edges = materialize(user_client_edges(logs), "identity-edges")
    labels = logs.where(F.col(USER).isNotNull()).select(USER).distinct().withColumn("label", F.col(USER))
    labels = materialize(labels, "identity-labels")
    while True:
        client_label = edges.join(labels, USER).groupBy(CLIENT).agg(F.min("label").alias("via"))
        offered = edges.join(client_label, CLIENT).groupBy(USER).agg(F.min("via").alias("via"))
        stepped = (
            labels.join(offered, USER, "left")
            .select(USER, F.least("label", F.coalesce("via", "label")).alias("label"))
        )
        # Pointer jump: take the label of the user named by the label.
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("t"), F.col("s.label") == F.col(f"t.{USER}"), "left")
            .select(F.col(f"s.{USER}").alias(USER), F.least("s.label", F.coalesce("t.label", "s.label")).alias("label"))
        )
        jumped = materialize(jumped, "identity-labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), USER).where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.limit(1).count() == 0:
            break
    sizes = labels.groupBy(F.col("label").alias("cluster_id")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, F.col("label") == F.col("cluster_id")).select(USER, "cluster_id", "cluster_size")
