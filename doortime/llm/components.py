"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from doortime.operators.joins import salted_join
from doortime.sources.scratch import StagedTable


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``edges_df`` (``a``, ``b``) to ``root``, the smallest node in its component.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is redirected to
    the grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never
    grows, and a chain halves in length per iteration. The algorithm has converged when every component is a star.
    """
    edges = StagedTable(_orient_edges(edges_df), "edges")
    while True:
        endpoints = edges.rows.selectExpr("explode(array(high, low)) AS node", "low")
        node_stats = endpoints.groupBy("node").agg(
            F.min("low").alias("parent"),
            F.count("*").alias("n"),
            F.expr("count_if(low < node) AS n_below"),
        )
        observation = Observation()
        metrics = F.expr("count_if(n_below > 0 AND n > 1) AS unsettled"), F.expr(
            "sum(n) AS n_ends"
        )
        nodes = StagedTable(node_stats.observe(observation, *metrics), "parents")
        if not observation.get["unsettled"]:
            edges.discard()
            return nodes.rows.selectExpr("node", "parent AS root")

        updated_edges = edges.rows
        for endpoint in ("high", "low"):
            parents = nodes.rows.selectExpr(
                f"node AS {endpoint}", f"parent AS {endpoint}_parent", "n"
            )
            updated_edges = salted_join(
                updated_edges, parents, endpoint, observation.get["n_ends"]
            )
        updated_edges = updated_edges.selectExpr(
            "IF(low = high_parent, high, high_parent) AS a", "low_parent AS b"
        )
        previous_edges = edges
        edges = StagedTable(_orient_edges(updated_edges), "edges")
        previous_edges.discard()
        nodes.discard()


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
