"""Connected components of a graph of any size, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralayer.session import stage


def _smaller_ends(links: DataFrame) -> DataFrame:
    """Links (a, b) with a > b: each node's smaller neighbours hang on the smallest of them, as does the node."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(least, "a").select("a", "b", "m")
    return joined.selectExpr("b as a", "m as b").where("a != b").union(joined.selectExpr("a", "m as b")).distinct()


def _larger_ends(links: DataFrame) -> DataFrame:
    """Links (a, b) with a > b: each node's larger neighbours hang on its smallest neighbour, or on itself."""
    both = links.union(links.selectExpr("b as a", "a as b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").selectExpr("b as a", "m as b").distinct()


def connected_components(nodes: DataFrame, links: DataFrame, name: str = "components") -> DataFrame:
    """(id, component) for every id of `nodes`: the smallest id that links (a, b) lead to, over any number of them.

    Links are turned towards smaller ids by turns at both ends until every node hangs on the smallest of its
    component. The number of rounds grows with the logarithm of the longest chain. Links of a node to itself,
    repeated and null ones do no harm; both ends must be in `nodes`."""
    turned = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, before = stage(turned, f"{name}-links"), None
    while True:
        # A fingerprint of the set of links tells whether the round changed any.
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, state = now, stage(_smaller_ends(_larger_ends(state)), f"{name}-links")
    hung = state.selectExpr("a as id", "b as component")
    return nodes.select("id").distinct().join(hung, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
