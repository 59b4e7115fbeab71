"""Hard negatives for training embeddings: rows of other labels nearly as close as the positives.

Candidates lie in cover trees. All get one more component that gives them the same length, so
that the distance to a row tells its inner product, and a node's covering radius bounds those
of all rows below it.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflux.llm.common import written

# Rows in one tree; a task holds a forest of them.
TREE_ROWS = 2048
# Rows that are compared one by one instead of being divided further.
LEAF_ROWS = 32
# Vector components that a task holds of candidates and of anchors.
TASK_COMPONENTS = 4_000_000


class Node:
    """Rows around a centre: some compared themselves, the others in nodes of half the radius."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, centre: int, radius: float, children: list[Node]):
        self.rows, self.vectors, self.centre, self.radius, self.children = rows, vectors, centre, radius, children


def cover_tree(vectors: np.ndarray, first: int, length2: float) -> Node:
    """The tree of some rows, which are numbered from ``first``; ``length2`` is the square of the common length."""
    distances = np.sqrt(np.maximum(0, 2 * (length2 - vectors @ vectors.T - _missing(vectors, length2))))

    def node(own: np.ndarray) -> Node:
        radius = float(distances[own[0], own].max())
        alone, children = [], []
        if len(own) <= LEAF_ROWS or radius == 0:
            alone = own
        else:
            rest = own
            while len(rest):
                near = distances[rest[0], rest] <= radius / 2
                if near.sum() == 1:
                    alone.append(rest[0])
                else:
                    children.append(node(rest[near]))
                rest = rest[~near]
        alone = np.array(alone, np.int64)
        return Node(first + alone, vectors[alone], first + int(own[0]), radius, children)

    return node(np.arange(len(vectors)))


def _missing(vectors: np.ndarray, length2: float) -> np.ndarray:
    """The inner products of the components that bring all rows to a common length."""
    added = np.sqrt(np.maximum(0, length2 - np.einsum("ij,ij->i", vectors, vectors)))
    return np.outer(added, added)


class Forest:
    """Cover trees over candidates with whole-numbered components."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.length2 = float(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))
        self.trees = [cover_tree(vectors[a:a + TREE_ROWS], a, self.length2) for a in range(0, len(ids), TREE_ROWS)]

    def searcher(self, anchor: np.ndarray):
        """A function that finds the best candidates for one anchor; it remembers scores between calls."""
        known: dict[int, np.ndarray] = {}
        reach = float(anchor @ anchor) + self.length2
        slack = 1 + 1e-9 * reach  # for rounded distances; scores themselves are exact

        def bounds(node: Node) -> tuple[float, float]:
            """The least and the greatest score that a row below a node can have."""
            distance = np.sqrt(max(0.0, reach - 2 * float(self.vectors[node.centre] @ anchor)))
            return ((reach - (distance + node.radius) ** 2) / 2 - slack,
                    (reach - max(0.0, distance - node.radius) ** 2) / 2 + slack)

        def search(usable, n: int, low: float = -np.inf, high: float = np.inf) -> list[tuple[int, int]]:
            """The ``n`` best ``(score, id)`` with a score from ``low`` to ``high`` among the rows for
            which ``usable(rows)`` holds: highest score first, then smallest id."""
            best: list[tuple[int, int]] = []  # (-score, id), ascending
            order, heap = count(), []

            def push(nodes: list[Node]) -> None:
                for node in nodes:
                    least, greatest = bounds(node)
                    if greatest >= low and least <= high:
                        heapq.heappush(heap, (-greatest, next(order), node))

            push(self.trees)
            while heap:
                greatest, _, node = heapq.heappop(heap)
                if len(best) == n and -greatest < -best[-1][0]:
                    break
                if len(node.rows):
                    if id(node) not in known:
                        known[id(node)] = node.vectors @ anchor
                    scores = known[id(node)]
                    floor = max(low, -best[-1][0]) if len(best) == n else low
                    hits = np.flatnonzero((scores >= floor) & (scores <= high))
                    hits = hits[usable(node.rows[hits])]
                    if len(hits) > n:
                        hits = hits[np.lexsort((self.ids[node.rows[hits]], -scores[hits]))[:n]]
                    best = sorted([*best, *zip((-scores[hits]).astype(np.int64).tolist(), self.ids[node.rows[hits]].tolist())])[:n]
                push(node.children)
            return [(-score, own) for score, own in best]

        return search


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one width, filled up with zeros."""
    found = np.zeros((len(column), width))
    lengths = np.array([len(own) for own in column], np.int64) if len(column) else np.empty(0, np.int64)
    found[np.arange(width) < lengths[:, None]] = column.combine_chunks().flatten().to_numpy()
    return found


def _width(*columns: pa.ChunkedArray) -> int:
    return max((len(own) for column in columns for own in column), default=0)


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and
    rounded down. Higher scores come first, then smaller ids. An anchor's positives are the first
    ``n_positives`` other rows of its label. Of the rows of other labels with at least
    ``least_percent`` percent of the positive's score, and at most that score, the first
    ``n_negatives`` are returned: ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.

    Rows without an id, a label or a vector, and those with a null or non-finite component, take no
    part; of rows that repeat an id one does. Shorter vectors are filled up with zeros. Anchors
    without positives, and positives with an empty window, give no rows. Other columns are ignored.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & finite)
              .select(F.col(id_col).cast("bigint").alias("id"), F.struct(
                  F.col(label_col).cast("string").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")).alias("row")))
    usable = written(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    size = F.sum(F.size("vector") + 1)
    n_candidates, n_anchors = usable.agg(size, F.sum(F.when(F.col("anchor"), F.size("vector") + 1))).first()
    n_blocks, n_chunks = (-(-(n or 1) // TASK_COMPONENTS) for n in (n_candidates, n_anchors))

    # Every block of candidates meets every chunk of anchors in a task of its own.
    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))}).groupBy("block", "chunk")

    candidates = dealt(usable.select("id", "label", "vector"), "block", n_blocks, "chunk", n_chunks)
    anchors = usable.where("anchor").select("id", "label", "vector")

    def searches(own: pa.Table, asked: pa.Table):
        """For each anchor its row number, its label's rows among the candidates, and its search."""
        width = _width(own["vector"], asked["vector"])
        names = {label: k for k, label in enumerate(set(own["label"].to_pylist()) | set(asked["label"].to_pylist()))}
        forest = Forest(own["id"].to_numpy(), np.array([names[x] for x in own["label"].to_pylist()], np.int64),
                        _matrix(own["vector"], width))
        for k, (anchor, label) in enumerate(zip(_matrix(asked["vector"], width), asked["label"].to_pylist())):
            yield k, names[label], forest, forest.searcher(anchor)

    def positives(own: pa.Table, asked: pa.Table) -> pa.Table:
        found, ids = [], asked["id"].to_pylist()
        for k, label, forest, search in searches(own, asked):
            same = lambda rows: (forest.labels[rows] == label) & (forest.ids[rows] != ids[k])
            found += [(ids[k], own_id, score) for score, own_id in search(same, n_positives)]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def negatives(own: pa.Table, asked: pa.Table) -> pa.Table:
        found, ids, wanted = [], asked["id"].to_pylist(), asked["positives"].to_pylist()
        for k, label, forest, search in searches(own, asked):
            other = lambda rows: forest.labels[rows] != label
            for positive in wanted[k]:
                high = positive["positive_score"]
                low = -(-least_percent * high // 100)
                if low <= high:
                    found += [(ids[k], positive["positive_id"], high, own_id, score)
                              for score, own_id in search(other, n_negatives, low, high)]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def first(table: DataFrame, keys: list[str], own: str, n: int) -> DataFrame:
        order = Window.partitionBy(keys).orderBy(F.desc(f"{own}_score"), f"{own}_id")
        return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = candidates.cogroup(dealt(anchors, "chunk", n_chunks, "block", n_blocks)).applyInArrow(
        positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    lists = (first(near, ["anchor_id"], "positive", n_positives).groupBy(F.col("anchor_id").alias("id"))
             .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = written(anchors.join(lists, "id"), "positives")
    hard = candidates.cogroup(dealt(asked, "chunk", n_chunks, "block", n_blocks)).applyInArrow(
        negatives, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return first(hard, ["anchor_id", "positive_id"], "negative", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(names), names)
