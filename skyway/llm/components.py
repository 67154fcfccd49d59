"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with its component.

    Randomised contraction: in each round every node joins the smallest of
    itself and its neighbours, the edges are rewritten to those
    representatives, and loops and repeats fall away.  The first round orders
    nodes by their own value, which finishes stars around their smallest
    member at once; later rounds order them by a fresh hash, which shrinks any
    graph by a constant factor in expectation.  A hub costs no more than its
    partial minimum, and only rounds of geometrically falling size are kept.

    Returns ``node`` and ``component`` (the smallest node of the component).
    Self-loops, repeated edges and edges with a null end are allowed: loops
    keep their node, null ends are ignored.  An empty table gives no rows.
    """
    start = edges.select("a", "b").where("a is not null and b is not null").distinct().transform(stored)
    rest, rounds = start, []
    while rounds == [] or not rest.isEmpty():
        def rank(column: str):
            return F.struct((F.xxhash64(F.lit(len(rounds)), column) if rounds else F.lit(0)).alias("rank"),
                            F.col(column).alias("node"))

        ends = rest.select("a", "b").union(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = (ends.groupBy("a").agg(F.min(rank("b")).alias("least"))
                  .select(F.col("a").alias("node"), F.least("least", rank("a"))["node"].alias("into")).transform(stored))
        rounds.append(joined)
        left = joined.select(F.col("node").alias("a"), F.col("into").alias("into_a"))
        right = joined.select(F.col("node").alias("b"), F.col("into").alias("into_b"))
        rest = (rest.join(left, "a").join(right, "b").where("into_a <> into_b")
                .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
                .distinct().transform(stored))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("into"), F.col("into").alias("root"))
        found = (rounds.pop().join(later, "into", "left")
                 .select("node", F.coalesce("root", "into").alias("into")))
    found = found.transform(stored)  # else every use of the result would plan and run all rounds again
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component").transform(stored)


def paired_blocks(groups: DataFrame, size: int) -> DataFrame:
    """Deal the members of each component to tasks in which every two of them meet.

    ``groups`` has ``node`` and ``component``.  A component is cut into blocks
    of about ``size`` nodes; every two blocks, and every block by itself, have a
    task of their own.  Returns ``node``, ``component``, ``own`` (the node's
    block) and the task's blocks ``one`` <= ``two``.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    return (groups.join(blocks, "component")
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", "component", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))
