"""Connected components of a large graph by repeated joins.

Alternates two steps until no edge changes: every node hands its larger
neighbours to its smallest one, then every node links itself and its smaller
neighbours to the smallest.  Edges end as one star per component.  A node with
very many neighbours is never gathered: minima are aggregations and the joins
that follow can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.storage import written


def component_labels(edges: DataFrame) -> DataFrame:
    """(``node``, ``label``) for every node of ``edges`` (``a``, ``b``); the label is the smallest node reached.

    Edges with a null end and self-loops are ignored; an empty graph gives an empty table.
    """
    state = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    mark = _fingerprint(state)
    while mark[0]:
        state = written(_small_star(_large_star(state)), "edges")
        previous, mark = mark, _fingerprint(state)
        if mark == previous:
            break
    labels = state.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels.union(labels.select("label", "label").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, equal exactly when the edge set stopped changing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    least = written(down.groupBy("a").agg(F.min("b").alias("least")), "least")
    return (down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).distinct())
