"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and scored on Spark.

Fitting never copies the training set: a pool of at most ``trees * psi`` rows is taken by
smallest seeded hash (a bounded top-k), each tree then takes the ``psi`` pool rows with the
smallest hash of (tree, row), and ``groupBy("tree_id").applyInPandas`` grows one tree per
group of at most ``psi`` rows. The forest is a node table of at most ``trees * (2 psi - 1)``
rows (76,650 for 150 trees of 256 rows), a proven bound that makes it safe to broadcast
for scoring, which runs vectorised over Arrow batches in ``mapInPandas``.

A forest cannot tell how far outside its training range a point lies: a point beyond the
range in a few features isolates only as fast as the range's edge allows. Incidents are
recognised best when the training data contains some of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = (
    "tree_id int, node_id int, feature int, threshold double, left_child int, right_child int, "
    "size long, depth int"
)


def average_path_length(m):
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def c_of(m: int) -> float:
    return float(average_path_length(np.array([m]))[0])


def _growth_kernel():
    """The tree-growing routine as a self-contained closure, so Python workers need only NumPy."""
    import numpy as np

    def grow_tree(x, rng, height_limit):
        """Grow one isolation tree: node tuples (node_id, feature, threshold, left, right, size, depth)."""
        nodes = []
        stack = [(np.arange(len(x)), 0, -1, False)]
        while stack:
            idx, depth, parent, is_right = stack.pop()
            node_id = len(nodes)
            nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
            if parent >= 0:
                nodes[parent][4 if is_right else 3] = node_id
            if depth >= height_limit or len(idx) <= 1:
                continue
            part = x[idx]
            lo, hi = part.min(axis=0), part.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if candidates.size == 0:
                continue
            feature = int(rng.choice(candidates))
            threshold = float(rng.uniform(lo[feature], hi[feature]))
            go_left = part[:, feature] < threshold
            if go_left.all() or not go_left.any():
                continue
            nodes[node_id][1] = feature
            nodes[node_id][2] = threshold
            stack.append((idx[~go_left], depth + 1, node_id, True))
            stack.append((idx[go_left], depth + 1, node_id, False))
        return [tuple(n) for n in nodes]

    return grow_tree


def _severity_kernel():
    """Vectorised forest traversal as a self-contained closure (NumPy only)."""
    import numpy as np

    def severity(arrays, x):
        feature, threshold = arrays["feature"], arrays["threshold"]
        left, right, leaf_path = arrays["left"], arrays["right"], arrays["leaf_path"]
        m = x.shape[0]
        rows = np.arange(m)
        total = np.zeros(m)
        trees = feature.shape[0]
        for t in range(trees):
            node = np.zeros(m, dtype=np.int64)
            for _ in range(arrays["max_depth"]):
                f = feature[t, node]
                leaf = f < 0
                if leaf.all():
                    break
                go_left = x[rows, np.maximum(f, 0)] < threshold[t, node]
                step = np.where(go_left, left[t, node], right[t, node])
                node = np.where(leaf, node, step)
            total += leaf_path[t, node]
        return np.power(2.0, -(total / trees) / arrays["c_psi"])

    return severity


def fit_nodes(samples: DataFrame, features: list[str], seed: int, psi: int) -> DataFrame:
    """Grow one tree per ``tree_id`` group of ``samples``; returns the node table."""
    height_limit = int(math.ceil(math.log2(max(psi, 2))))
    grow_tree = _growth_kernel()

    def grow(pdf):
        import numpy as np
        import pandas as pd

        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values("sample_hash", kind="mergesort")
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree_id])
        rows = grow_tree(x, rng, height_limit)
        out = pd.DataFrame(rows, columns=["node_id", "feature", "threshold", "left_child", "right_child", "size", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out.astype({"tree_id": "int32", "node_id": "int32", "feature": "int32", "left_child": "int32",
                           "right_child": "int32", "size": "int64", "depth": "int32"})

    return samples.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)


def tree_samples(train: DataFrame, key_cols: list[str], features: list[str], trees: int, seed: int, psi: int, rows: int) -> DataFrame:
    """Each tree's ``psi`` training rows, drawn without replacement by seeded hashes.

    The pool is the trees * psi rows with the smallest hashes. Hashes are spread evenly over ``rows``
    rows, so a bound finds little more than those, and partitions send no other rows to be sorted.
    """
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    hashed, wanted, share = train.select(*features, row_hash.alias("row_hash")), min(trees * psi, rows), 1.1 * trees * psi / rows
    while share < 1:
        below = hashed.where(F.col("row_hash") < int(2**64 * share) - 2**63)
        if below.count() >= wanted:
            hashed = below
            break
        share *= 2
    pool = hashed.orderBy("row_hash").limit(trees * psi)
    per_tree = pool.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree_id")
    ).withColumn("sample_hash", F.xxhash64(F.lit(seed), F.col("tree_id"), F.col("row_hash")))
    ranked = per_tree.withColumn(
        "_pick", F.row_number().over(Window.partitionBy("tree_id").orderBy("sample_hash", "row_hash"))
    )
    return ranked.where(F.col("_pick") <= psi).drop("_pick")


@dataclass
class Forest:
    """Node arrays of a fitted forest, padded to the largest tree."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_path: np.ndarray
    max_depth: int
    psi: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, psi: int) -> "Forest":
        trees = int(nodes["tree_id"].max()) + 1
        width = int(nodes["node_id"].max()) + 1
        feature = np.full((trees, width), -1, dtype=np.int64)
        threshold = np.zeros((trees, width))
        left = np.zeros((trees, width), dtype=np.int64)
        right = np.zeros((trees, width), dtype=np.int64)
        leaf_path = np.zeros((trees, width))
        t = nodes["tree_id"].to_numpy(dtype=np.int64)
        n = nodes["node_id"].to_numpy(dtype=np.int64)
        feature[t, n] = nodes["feature"].to_numpy(dtype=np.int64)
        threshold[t, n] = nodes["threshold"].to_numpy(dtype=float)
        left[t, n] = np.maximum(nodes["left_child"].to_numpy(dtype=np.int64), 0)
        right[t, n] = np.maximum(nodes["right_child"].to_numpy(dtype=np.int64), 0)
        leaf_path[t, n] = nodes["depth"].to_numpy(dtype=float) + average_path_length(nodes["size"].to_numpy())
        return cls(feature, threshold, left, right, leaf_path, int(nodes["depth"].max()), psi)

    def arrays(self) -> dict:
        return {
            "feature": self.feature,
            "threshold": self.threshold,
            "left": self.left,
            "right": self.right,
            "leaf_path": self.leaf_path,
            "max_depth": self.max_depth,
            "c_psi": c_of(self.psi),
        }

    def severity(self, x: np.ndarray) -> np.ndarray:
        """``2 ** (-mean path length / c(psi))`` per row of ``x``: in (0, 1], higher is stranger."""
        return _severity_kernel()(self.arrays(), np.asarray(x, dtype=float))


def score_frame(df: DataFrame, forest: Forest, features: list[str], out_col: str = "severity") -> DataFrame:
    """Append the unrounded severity of every row, scored in Arrow batches on the executors."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(forest.arrays())
    schema = StructType(list(df.schema.fields) + [StructField(out_col, DoubleType())])
    severity = _severity_kernel()

    def score(batches):
        import numpy as np

        arrays = shared.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            pdf[out_col] = severity(arrays, x) if len(pdf) else np.zeros(0)
            yield pdf

    return df.mapInPandas(score, schema)
