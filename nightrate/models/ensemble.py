"""Fixed-size tree ensembles that are shipped to the executors for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from nightrate.functions.arrays import map_vectors
from nightrate.models.preparation import Preprocessor
from nightrate.models.trees import Tree, sum_permuted_predictions


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Predicts `intercept + scale * sum(tree predictions)`. `scale` is 1 for boosting and 1 / n_trees for a forest."""

    preparation: Preprocessor
    intercept: float
    trees: list[Tree]
    scale: float = 1.0

    def predict(self, prepared: DataFrame, name: str, keep: Sequence[str]) -> DataFrame:
        """See `Model.predict`."""
        trees = self.trees
        features = self.preparation.tree_vector(prepared)
        total = map_vectors(
            lambda x: sum(tree.predict(x) for tree in trees), "double", features
        )
        return prepared.select(*keep, (self.intercept + self.scale * total).alias(name))

    def swap_errors(self, pairs: DataFrame) -> DataFrame:
        """Compute squared errors for permutation importance using `trees.sum_permuted_predictions`.

        Maps rows of (repeat, label, inputs, donor) to (repeat, errors).
        """
        intercept = self.intercept
        trees = self.trees
        scale = self.scale

        def compute_squared_errors(
            x: np.ndarray, donors: np.ndarray, labels: np.ndarray
        ) -> np.ndarray:
            return (
                labels - intercept - scale * sum_permuted_predictions(trees, x, donors)
            ) ** 2

        vectors = col("inputs"), col("donor"), array("label")
        return pairs.select(
            "repeat",
            map_vectors(compute_squared_errors, "array<double>", *vectors).alias(
                "errors"
            ),
        )
