"""Connected components by alternating large-star and small-star steps.

Each step hangs neighbours on the smallest vertex known nearby: large-star
links every larger neighbour of a vertex to the smallest one around it,
small-star does so for the smaller neighbours. The edge list never grows, and
when it stops changing, every component is one star around its smallest
vertex. Long chains halve in every pair of steps, so the number of steps
grows with the logarithm of the longest chain and needs no limit.

Every edge list is persisted and then checkpointed to the shared checkpoint
folder (the write reads the persisted rows, so nothing is computed twice);
lineage stays one step long, so a lost executor recomputes one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragline.session import enable_checkpoints


def _kept(df: DataFrame) -> tuple[DataFrame, tuple]:
    """Persist, then checkpoint eagerly; also a summary that tells two
    different edge lists apart."""
    held = df.persist()
    stored = held.checkpoint()
    h = F.xxhash64("src", "dst")
    summary = held.agg(F.count("*"), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).first()
    held.unpersist()
    return stored, tuple(summary)


def _nearest(pairs: DataFrame) -> DataFrame:
    """For every ``src`` the smallest vertex among itself and its ``dst``."""
    return pairs.groupBy("src").agg(F.min("dst").alias("_low")).select("src", F.least("src", "_low").alias("_low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    moved = both.join(_nearest(both), "src").where(F.col("dst") > F.col("src"))
    return moved.select(F.col("dst").alias("src"), F.col("_low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger to the smaller vertex."""
    low = _nearest(edges)
    moved = edges.join(low, "src").where(F.col("dst") != F.col("_low")).select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
    return moved.unionByName(low.select("src", F.col("_low").alias("dst"))).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``(id, component)`` for every vertex that has an
    edge and is not the smallest of its component."""
    enable_checkpoints(edges.sparkSession)
    directed = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    current, before = _kept(directed.distinct())
    while True:
        current, summary = _kept(_small_star(_large_star(current)))
        if summary == before:
            return current.select(F.col("src").alias("id"), F.col("dst").alias("component"))
        before = summary


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` -> ``(id, component)`` where
    component is the smallest id reachable from ``id`` (ids must be
    comparable; strings compare in code-point order)."""
    stars = component_stars(edges)
    return vertices.select("id").distinct().join(stars, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
