"""Entity resolution of organization records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.functions.cleaning import blank_to_null, standard_key
from wharfline.operators.graph import connected_labels


def organization_entity_clusters(organization: DataFrame) -> DataFrame:
    """Cluster records linked by equal standard identifiers, or by equal names at one location.

    cluster_id is the smallest raw identifier in the cluster, cluster_size its record count.
    """
    links = [
        [standard_key("organizationIdentifier")],
        [F.upper(blank_to_null("name")), F.col("locationIdentifier")],
    ]
    labels = connected_labels(organization, "organizationIdentifier", links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("organizationIdentifier"), F.col("label").alias("cluster_id"), "cluster_size"
    )
