"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from voltwarden.functions.columns import alias_columns
from voltwarden.session import materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    Paths shrink geometrically, so the number of iterations is logarithmic in path length. Each iteration uses min
    aggregations and joins, and never collects a node's adjacency list in one place.
    """
    links = edges.select(
        *alias_columns(node=greatest(src, dst), root=least(src, dst))
    ).filter("node <> root")
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _min_neighbour(edges).withColumnRenamed("node", "root")
    return edges.join(parents, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(_min_neighbour(edges), "node")
        .select(*alias_columns(node=new_node, root="least"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = array(
        struct(*alias_columns(id="node", points=lit(True))),
        struct(*alias_columns(id="root", points=lit(False))),
    )
    degrees = (
        edges.select(inline(endpoints))
        .groupBy("id")
        .agg(*alias_columns(points=F.max("points"), degree=count("*")))
    )
    return degrees.filter("points AND degree > 1").isEmpty()
