"""Orders linked through shared platform order ids, as connected components.

Every order that names a platform id is linked to the smallest order that names it, and only
linked orders take part in the search for components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components


def order_identity_clusters(orders: DataFrame, id_map: DataFrame) -> DataFrame:
    """(store_id, order_id, cluster_id, cluster_size) for every order.

    cluster_id is the smallest order_id of the component; unlinked orders
    form clusters of one.  Map rows of unknown orders are ignored.
    """
    nodes = orders.select("store_id", "order_id").distinct()
    own = orders.where(F.col("platform_order_id").isNotNull()).select(
        "store_id", "order_id", F.col("platform_order_id").alias("pid"))
    mapped = id_map.where(F.col("platform_order_id").isNotNull()).select(
        "store_id", "order_id", F.col("platform_order_id").alias("pid")).join(
        nodes, ["store_id", "order_id"], "left_semi")
    named = own.unionByName(mapped).distinct()
    first = named.groupBy("store_id", "pid").agg(F.min("order_id").alias("first"))
    links = named.join(first, ["store_id", "pid"]).where("order_id <> first").select(
        F.struct("store_id", "order_id").alias("a"),
        F.struct("store_id", F.col("first").alias("order_id")).alias("b"))
    found = connected_components(links).select(
        "node.store_id", "node.order_id", F.col("component.order_id").alias("cluster_id"))
    labels = nodes.join(found, ["store_id", "order_id"], "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "order_id"))
    sizes = labels.groupBy("store_id", "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["store_id", "cluster_id"]).select(
        "store_id", "order_id", "cluster_id", "cluster_size")
