"""Why a forest gave a row its fraud probability.

Each node of a tree has a fraud share, that of the training rows that reached
it. Along a row's path the share changes from split to split; each change is
credited to the feature that the split looks at. What the trees start from plus
all changes is exactly the forest's probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch import columns as C
from riskwatch.operators.model import forest_of, score

NODE = np.dtype([("feature", "i4"), ("threshold", "f8"), ("left", "i4"), ("right", "i4"), ("share", "f8")])


def forest_nodes(model: PipelineModel) -> tuple[np.ndarray, np.ndarray]:
    """(nodes of all trees, places of the roots). A leaf leads to itself.

    The table's size depends only on the number and depth of the trees.
    """
    nodes: list = []

    def add(node) -> int:
        at, share = len(nodes), node.impurityStats().prob(1.0)
        nodes.append((0, 0.0, at, at, share))
        if node.subtreeDepth() > 0:
            split = node.split()
            nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), share)
        return at

    roots = [add(tree._java_obj.rootNode()) for tree in forest_of(model).trees]
    return np.array(nodes, NODE), np.array(roots)


def contributions(nodes: np.ndarray, roots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How much each feature (column) raised or lowered each row's probability, as a mean over the trees."""
    found, rows = np.zeros(values.shape), np.arange(len(values))
    for root in roots:
        at = np.full(len(values), root)
        while True:
            node = nodes[at]
            after = np.where(values[rows, node["feature"]] <= node["threshold"], node["left"], node["right"])
            if (after == at).all():
                break
            found[rows, node["feature"]] += nodes["share"][after] - node["share"]
            at = after
    return found / len(roots)


def explain(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Each row's fraud probability, the forest's ``base``, each feature's contribution and the feature that raised it most."""
    nodes, roots = forest_nodes(model)

    @F.arrow_udf("array<double>")
    def credit(*features: pa.Array) -> pa.Array:
        values = np.stack([feature.to_numpy(zero_copy_only=False) for feature in features], axis=1)
        found = contributions(nodes, roots, values)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype="i4") * found.shape[1], found.ravel())

    scored = score(model, rows, keep=[C.TRANSACTION_ID, *C.FEATURES])
    scored = scored.withColumn("contributions", credit(*[F.col(name).cast("double") for name in C.FEATURES]))
    return scored.select(C.TRANSACTION_ID, "fraud_probability", F.lit(float(nodes["share"][roots].mean())).alias("base"),
                         "contributions", _top(F.col("contributions")).alias("top_feature"))


def _top(found: Column) -> Column:
    names = F.array(*[F.lit(name) for name in C.FEATURES])
    most = F.array_max(found)
    return F.when(most > 0, F.element_at(names, F.array_position(found, most).cast("int")))
