"""Distributed connected components, computed by hooking each node to its smallest neighbour and contracting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.frames import lookup_join, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each non-root ``node`` to its ``root``, the smallest id in its component.

    Every two iterations at least halve the number of nodes with edges. Each iteration's result is materialized.
    """
    edges = _canonicalize_edges(edges)
    labels = edges.withColumnRenamed("other", "root").limit(0)
    while not edges.isEmpty():
        roots = _compress_paths(
            materialize(
                edges.groupBy("node").agg(F.min("other").alias("root")), "hooks"
            )
        )
        labels = materialize(
            _replace_with_roots(labels, "root", roots, spread_by="node").unionByName(
                roots
            ),
            "roots",
        )
        edges = _canonicalize_edges(
            _replace_with_roots(
                _replace_with_roots(edges, "node", roots, spread_by="other"),
                "other",
                roots,
                spread_by="node",
            )
        )
    return labels.select("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "other"
    )
    return materialize(
        edges.select(*endpoints).filter("node > other").distinct(), "links"
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at its root using pointer jumping, which doubles the distance covered in each iteration."""
    while (
        not (grandparents := _join_roots(forest, "root", forest, spread_by="node"))
        .dropna()
        .isEmpty()
    ):
        forest = materialize(
            grandparents.select("node", F.coalesce("onward", "root").alias("root")),
            "hooks",
        )
    return forest


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    return (
        _join_roots(df, column, roots, spread_by)
        .withColumn(column, F.coalesce("onward", column))
        .drop("onward")
    )


def _join_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    return lookup_join(
        df,
        roots.selectExpr(f"node AS {column}", "root AS onward"),
        [column],
        spread_by,
        "left",
    )
