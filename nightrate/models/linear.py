"""Linear price models, with grid search over ridge, lasso and elastic-net penalties."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, asc, col, concat_ws, desc, expr, lit

from nightrate.columns import LABEL
from nightrate.functions.arrays import map_vectors
from nightrate.models import categories
from nightrate.models.components import AmenityComponents
from nightrate.models.least_squares import RIDGE, LeastSquares
from nightrate.models.preparation import (
    SKEWED_FEATURES,
    Preprocessor,
    fit_preprocessor,
    log_transform_skewed,
)
from nightrate.sources.tables import create_local_dataframe

ZERO_WEIGHT = 1e-8
REPORTED_COEFFICIENTS = 15
SCORES_SCHEMA = "alpha_no int, ratio_no int, alpha double, l1_ratio double, cv_mse double, cv_r2 double, is_best boolean"


@dataclass(frozen=True)
class PenaltyGrid:
    """A grid of `n_alphas` log-spaced regularisation strengths from `lowest` to `highest`, for each L1 ratio."""

    lowest: float
    highest: float
    n_alphas: int
    l1_ratios: tuple[float, ...]

    @property
    def alphas(self) -> np.ndarray:
        """The regularisation strengths in ascending order."""
        return np.geomspace(self.lowest, self.highest, self.n_alphas)


PENALTY_GRIDS = {
    "ridge": PenaltyGrid(0.001, 10_000, 100, (RIDGE,)),
    "lasso": PenaltyGrid(0.0001, 100, 50, (1.0,)),
    "elastic_net": PenaltyGrid(0.0001, 10, 30, (0.1, 0.3, 0.5, 0.7, 0.9, 0.95, 1.0)),
}


class NumericTerm(NamedTuple):
    """The term `weight` * (v - `center`) / `spread` for a feature x, where v is ln(1 + x) if `take_log`, else x."""

    take_log: bool
    center: float
    spread: float
    weight: float


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Predicts `intercept` plus its numeric `terms` plus the `weight` of each category in the dictionary."""

    preparation: Preprocessor
    intercept: float
    terms: dict[str, NumericTerm]

    def predict(
        self, prepared_df: DataFrame, output_col: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """See `Model.predict`. Values whose logarithm is undefined are treated as missing."""
        preprocessor = self.preparation
        terms = [self.terms[feature] for feature in preprocessor.linear_inputs]
        log_indices = [i for i, term in enumerate(terms) if term.take_log]
        log_fill_values = np.array(
            [
                math.log1p(preprocessor.fills[preprocessor.linear_inputs[i]])
                for i in log_indices
            ]
        )
        slopes = np.array([term.weight / term.spread for term in terms])
        centers = [term.center for term in terms]

        def compute_weighted_sum(x: np.ndarray) -> np.ndarray:
            x, is_undefined = x.copy(), x[:, log_indices] <= -1
            x[:, log_indices] = np.where(
                is_undefined,
                log_fill_values,
                np.log1p(np.where(is_undefined, 0, x[:, log_indices])),
            )
            x -= centers
            x *= slopes
            # Unlike a matrix product, this rounds identically regardless of the row's position in the batch.
            return x.sum(axis=1)

        numeric_sum = (
            map_vectors(
                compute_weighted_sum, "double", preprocessor.linear_vector(prepared_df)
            )
            if terms
            else lit(0.0)
        )
        categorical_sum = sum(
            expr(categories.entry_field_sql(feature, "weight", 0))
            for feature in preprocessor.categoricals
        )
        return prepared_df.select(
            *keep_cols,
            (self.intercept + categorical_sum + numeric_sum).alias(output_col),
        )

    def coefficients(self) -> DataFrame:
        """Return (feature, coefficient) on the preprocessed scale. Categories are named `<column>_<value>`."""
        dictionary_df = self.preparation.dictionary
        numeric_rows = [(name, term.weight) for name, term in self.terms.items()]
        return create_local_dataframe(
            dictionary_df.sparkSession,
            numeric_rows,
            "feature string, coefficient double",
        ).union(dictionary_df.select(concat_ws("_", "feature", "category"), "weight"))

    def count_zero_coefficients(self) -> int:
        """Count the coefficients that regularisation has shrunk to zero."""
        return self.coefficients().filter(F.abs("coefficient") < ZERO_WEIGHT).count()

    def extreme_coefficients(self, k: int = REPORTED_COEFFICIENTS) -> DataFrame:
        """Return (feature, side, coefficient) for the `top` and `bottom` `k` coefficients. Overlaps count as `top`."""
        coefficients_df = self.coefficients()
        top_df = coefficients_df.orderBy(desc("coefficient"), asc("feature")).limit(k)
        bottom_df = (
            coefficients_df.orderBy(asc("coefficient"), desc("feature"))
            .limit(k)
            .subtract(top_df)
        )
        extremes_df = top_df.withColumn("side", lit("top")).union(
            bottom_df.withColumn("side", lit("bottom"))
        )
        return extremes_df.select("feature", "side", "coefficient")


class TunedLinearModel(NamedTuple):
    """A model refitted on all training rows with the best penalty in `scores`."""

    model: LinearModel
    alpha: float
    l1_ratio: float
    scores: DataFrame


class LinearTrainer:
    """Preprocesses the training data once and reuses it to fit regularised regressions.

    Numeric features are log-transformed if skewed, median-imputed and standardised; categoricals are one-hot encoded.
    """

    def __init__(self, train_df: DataFrame, amenities: AmenityComponents | None = None):
        transformed_df = log_transform_skewed(train_df)
        self._preparation = preprocessor = fit_preprocessor(
            transformed_df, amenities, with_indicators=True
        )
        prepared_df = preprocessor.apply(transformed_df)
        dense = preprocessor.linear_vector(prepared_df)
        codes = categories.codes(preprocessor.categoricals)
        examples_df = prepared_df.select(
            "fold",
            col(LABEL).alias("label"),
            dense.alias("dense"),
            codes.alias("codes"),
        )
        cardinalities = categories.sizes(
            preprocessor.dictionary, preprocessor.categoricals
        )
        self._solver = LeastSquares(
            examples_df, np.array(list(preprocessor.fills.values())), cardinalities
        )

    def search(self, grid: PenaltyGrid) -> DataFrame:
        """Return (alpha_no, ratio_no, alpha, l1_ratio, cv_mse, cv_r2, is_best), averaged over the validation folds.

        Ridge is ranked by R-squared, with ties going to the smaller alpha; the others by MSE, with ties to the larger.
        """
        fold_mse, variances = self._solver.fold_scores(grid.alphas, grid.l1_ratios)
        # R-squared is undefined for a fold with constant labels, so it scores 0 for every penalty.
        has_variance = variances > 1e-12
        r2 = (1 - fold_mse[has_variance] / variances[has_variance, None, None]).sum(
            axis=0
        ) / len(variances)
        mse = fold_mse.mean(axis=0)

        grid_indices = list(np.ndindex(mse.shape))
        if grid.l1_ratios == (RIDGE,):
            best_index = max(grid_indices, key=lambda index: (r2[index], -index[1]))
        else:
            best_index = min(grid_indices, key=lambda index: (mse[index], -index[1]))
        rows = [
            (
                *reversed(index),
                alpha,
                l1_ratio,
                mse[index],
                r2[index],
                index == best_index,
            )
            for index, (l1_ratio, alpha) in zip(
                grid_indices, product(grid.l1_ratios, grid.alphas), strict=True
            )
        ]
        return create_local_dataframe(
            self._preparation.dictionary.sparkSession, rows, SCORES_SCHEMA
        )

    def fit(self, alpha: float, l1_ratio: float) -> LinearModel:
        """Fit a model on all training rows with the given penalty."""
        preprocessor = self._preparation
        solver = self._solver
        intercept, weights = solver.solve(alpha, l1_ratio)
        fill_values, terms = {}, {}
        for i, (name, median) in enumerate(preprocessor.fills.items()):
            take_log = name in SKEWED_FEATURES
            fill_values[name] = math.expm1(median) if take_log else median
            terms[name] = NumericTerm(
                take_log, solver.center[i], solver.spread[i], weights[i]
            )

        i = array_position(lit(list(preprocessor.categoricals)), col("feature")).alias(
            "place"
        )
        # Safe to collect: the solver has already validated the number of entries.
        entries = preprocessor.dictionary.select("*", i).toArrow()
        entries = entries.sort_by(
            [("place", "ascending"), ("tree_code", "ascending")]
        ).drop_columns("place")
        weighted_entries = entries.append_column(
            "weight", pa.array(weights[len(terms) :])
        )
        dictionary_df = preprocessor.dictionary.sparkSession.createDataFrame(
            weighted_entries
        )
        return LinearModel(
            replace(preprocessor, fills=fill_values, dictionary=dictionary_df),
            intercept,
            terms,
        )

    def tune(self, grid: PenaltyGrid) -> TunedLinearModel:
        """Run a grid search and refit with the best penalty."""
        scores_df = self.search(grid)
        best = scores_df.filter("is_best").first()
        return TunedLinearModel(
            self.fit(best.alpha, best.l1_ratio), best.alpha, best.l1_ratio, scores_df
        )
