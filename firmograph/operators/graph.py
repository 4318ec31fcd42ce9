"""Connected components of large graphs, and clusters of organisations by company number.

Each round every node follows smaller neighbours down to one that has none, in steps that
double in length, and the edges are then redrawn between the nodes reached. Only nodes
smaller than all their neighbours are left each time, so long chains settle in few rounds
whatever the order of ids, and edges inside a component vanish. Aggregates
over neighbours combine before the shuffle and are checkpointed (in the shared folder)
before they are joined back, so joins on a hot node can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node of its component, for every node with an edge.

    ``edges`` holds two columns of ids in any direction. Edges from a node to itself and
    edges with a null end are ignored.
    """
    shared_dir(edges.sparkSession)
    edges = _between(edges.toDF("a", "b")).checkpoint()
    names = None
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        moves = ends.groupBy(F.col("a").alias("at")).agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        while True:  # each pass doubles how far a node has followed smaller neighbours
            on = moves.select(F.col("at").alias("to"), F.col("to").alias("further"))
            moves = moves.join(on, "to").select("at", F.col("further").alias("to"), (F.col("further") < F.col("to")).alias("moved")).checkpoint()
            if moves.where("moved").isEmpty():
                break
        if names is None:
            names = moves.select(F.col("at").alias("node"), F.col("to").alias("component"))
        else:
            names = names.join(moves, names["component"] == moves["at"], "left") \
                .select("node", F.coalesce("to", "component").alias("component"))
        names = names.checkpoint()
        start = edges.join(moves, edges["a"] == moves["at"]).select(F.col("to").alias("a"), "b")
        redrawn = start.join(moves, start["b"] == moves["at"]).select("a", F.col("to").alias("b"))
        edges = _between(redrawn).checkpoint()
    if names is None:
        names = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names


def _between(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def identifier_clusters(edges: DataFrame) -> DataFrame:
    """Every organisation of the graph with its component id and component size.

    ``edges`` has columns ``organization_id`` and ``ico``. Organisations that share a number
    are tied to the smallest of them, so a number held by many costs one edge each.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("organization_id", "ico")
    first = edges.groupBy("ico").agg(F.min("organization_id").alias("first")).checkpoint()
    components = connected_components(edges.join(first, "ico").select("organization_id", "first"))
    organizations = edges.select("organization_id").distinct()
    labels = organizations.join(components, organizations["organization_id"] == components["node"], "left") \
        .select("organization_id", F.coalesce("component", "organization_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("organization_id", "cluster_id", "cluster_size")
