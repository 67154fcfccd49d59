"""Links between similar embeddings, found by comparing all of them in blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.components import connected_components
from skyway.llm.stored import stored

#: Numbers in the vectors of one block at most, and blocks at least, so that small tables keep many tasks busy.
BLOCK, BLOCKS = 4_000_000, 12
#: Rows and columns of cosines computed at once.
TILE = 512, 2048
#: Pairs whose cosine is computed in double precision at once.
PAIRS = 20_000


def _merge(into: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``into`` names the smallest member of each node's class; the classes of every ``a`` and its ``b`` become one."""
    while True:
        a, b = into[a], into[b]
        apart = a != b
        if not apart.any():
            return into
        a, b = a[apart], b[apart]
        into[np.maximum(a, b)] = np.minimum(a, b)
        while (into[into] != into).any():
            into = into[into]


def _compared(threshold: float):
    def links(group: pa.Table) -> pa.Table:
        """Links between a task's two blocks, or within its one: how many each vector has, and what they connect."""
        group = group.take(pa.array(np.argsort(group.column("own").to_numpy(), kind="stable")))
        nodes, own, times = (group.column(c).to_numpy() for c in ("node", "own", "times"))
        exact = group.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(nodes), -1)
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        rough = exact.astype(np.float32)
        error = (exact.shape[1] + 2) * float(np.finfo(np.float32).eps)  # bound of a rough cosine's error
        one, two = group.column("one")[0].as_py(), group.column("two")[0].as_py()
        middle = len(nodes) if one == two else int(np.searchsorted(own, two))
        count, into = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
        for top in range(0, middle, TILE[0]):
            rows = rough[top:min(top + TILE[0], middle)]
            for left in range(top if one == two else middle, len(nodes), TILE[1]):
                near = rows @ rough[left:left + TILE[1]].T
                found = np.flatnonzero(near >= threshold - error)
                a, b = found // near.shape[1] + top, found % near.shape[1] + left
                sure = near.ravel()[found] >= threshold + error
                for first in range(0, len(unsure := np.flatnonzero(~sure)), PAIRS):
                    some = unsure[first:first + PAIRS]
                    sure[some] = np.einsum("ij,ij->i", exact[a[some]], exact[b[some]]) >= threshold
                if one == two:
                    sure &= a < b
                a, b = a[sure], b[sure]
                if len(a):
                    np.add.at(count, a, times[b])
                    np.add.at(count, b, times[a])
                    into = _merge(into, a, b)
        linked = count > 0
        return pa.table({"node": nodes[linked], "links": count[linked], "into": nodes[into[linked]]})
    return links


def link_embeddings(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links between all rows of ``embeddings`` (``vec_id``, ``embedding``) with a cosine of ``threshold`` or more.

    Every two different vectors are compared, so no link is missed however
    the vectors lie; the work grows with the square of their number.  Equal
    vectors count as one with a multiplicity.  The vectors are dealt into
    blocks, and every two blocks meet in a task of their own.  Cosines are
    computed in single precision, and those too close to the threshold for it
    again in double precision.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id``
    (smallest vec_id that links reach, itself included) and ``kept`` (vec_id is
    component_id).  Vectors that are null, zero or hold null or non-finite
    numbers link with nothing.  All other vectors must have the same length.  An
    empty table gives no rows; other columns are ignored.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    size = F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x * x)  # null or not finite if any number is
    usable = F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", usable.alias("usable"))
    distinct = (rows.where("usable").groupBy("embedding").agg(F.count("*").alias("times"))
                .withColumn("node", F.monotonically_increasing_id()).transform(stored))
    length = F.size("embedding")
    count, shortest, longest = distinct.agg(F.count("*"), F.min(length), F.max(length)).first()
    if shortest != longest:
        raise ValueError(f"embeddings have different lengths, from {shortest} to {longest}")
    blocks = max(BLOCKS, -(-count * (longest or 0) // BLOCK))

    met = (distinct.withColumn("own", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .select("node", "times", "embedding", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))
    exact = (met.repartition(blocks * (blocks + 1) // 2, "one", "two").groupBy("one", "two")
             .applyInArrow(_compared(threshold), "node long, links long, into long").transform(stored))
    linked = exact.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(exact.select(F.col("node").alias("a"), F.col("into").alias("b")))

    named = (rows.join(distinct, "embedding", "left").join(linked, "node", "left").join(classes, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return named.join(smallest, "component", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("times", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
