"""Fit feature preprocessing on training data and apply models to DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, log1p

from nightrate.columns import (
    CATEGORICALS,
    LABEL,
    LISTING_KEY,
    NUMERIC_FEATURES,
    PACKED_COMPONENTS,
    PACKED_INDICATORS,
    components,
    indicators,
    is_component,
    is_indicator,
)
from nightrate.functions.expressions import double_literal, quoted
from nightrate.listings.features import pack_amenities
from nightrate.models import categories
from nightrate.models.components import AmenityComponents
from nightrate.operators.packing import select_elements, packed_names
from nightrate.operators.quantiles import column_medians
from nightrate.operators.reshape import existing_columns, add_missing_columns
from nightrate.operators.sampling import seeded_hash
from nightrate.session import run_concurrently

# Right-skewed counts, transformed to ln(1 + x) for linear models.
SKEWED_FEATURES = ("minimum_nights", "number_of_reviews", "reviews_per_month")


@dataclass(frozen=True, eq=False)
class Preprocessor:
    """Transforms a DataFrame into model features.

    `fills` maps each numeric feature to its imputation value. `dictionary` lists the known values
    of the `categoricals`. `amenities` derives the component features for a DataFrame that has only indicators.
    """

    fills: dict[str, float]
    categoricals: Sequence[str]
    dictionary: DataFrame
    amenities: AmenityComponents | None = None

    @property
    def measures(self) -> list[str]:
        """The numeric features other than indicators and components."""
        return [
            name
            for name in self.fills
            if not is_indicator(name) and not is_component(name)
        ]

    @property
    def linear_inputs(self) -> list[str]:
        """The numeric features for linear models."""
        return [*self.measures, *indicators(self.fills), *components(self.fills)]

    @property
    def tree_inputs(self) -> list[str]:
        """The features for tree models, which use amenity components rather than individual indicators."""
        return [*self.measures, *components(self.fills), *self.categoricals]

    @property
    def indicator_tags(self) -> dict[str, str | None]:
        """The indicators that the model uses, directly or through components, mapped to their tags where known."""
        projected_tags = (
            zip(self.amenities.indicators, self.amenities.tags, strict=True)
            if self.amenities
            else ()
        )
        return dict.fromkeys(indicators(self.fills)) | dict(projected_tags)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the columns needed to assemble the feature vectors.

        A missing indicator means the amenity is absent. If all are missing, each component defaults to its mean.
        """
        df = pack_amenities(df)
        if (
            self.amenities
            and PACKED_INDICATORS in df.columns
            and PACKED_COMPONENTS not in df.columns
        ):
            df = self.amenities.project(df)
        column_types = {
            **dict.fromkeys(self.measures, "double"),
            **dict.fromkeys(self.categoricals, "string"),
        }
        impute_exprs = (
            f"coalesce({quoted(name)}, {double_literal(self.fills[name])})"
            for name in self.measures
        )
        # Pack the measures into an array first so the joins copy only a few columns.
        df = add_missing_columns(df, column_types).withColumn(
            "_measures", expr(f"array({', '.join(impute_exprs)})")
        )
        return categories.with_dictionary_entries(
            df, self.dictionary, self.categoricals
        )

    def linear_vector(self, prepared_df: DataFrame) -> Column:
        """Assemble `linear_inputs` from the output of `apply` into one array of doubles."""
        indicator_values = select_elements(
            prepared_df, PACKED_INDICATORS, indicators(self.fills)
        )
        return concat(
            "_measures",
            indicator_values,
            select_elements(prepared_df, PACKED_COMPONENTS, components(self.fills)),
        )

    def tree_vector(self, prepared_df: DataFrame) -> Column:
        """Assemble `tree_inputs` from the output of `apply` into one array of doubles."""
        codes = categories.codes(self.categoricals)
        return concat(
            "_measures",
            select_elements(prepared_df, PACKED_COMPONENTS, components(self.fills)),
            codes,
        )

    def examples(self, listings_df: DataFrame, *keep_cols: str | Column) -> DataFrame:
        """Return (draw, label, inputs, `keep_cols`...) for tree learners. `draw` is a hash of the listing key."""
        prepared_df = self.apply(listings_df)
        inputs = self.tree_vector(prepared_df).alias("inputs")
        return prepared_df.select(
            seeded_hash(*LISTING_KEY).alias("draw"),
            col(LABEL).alias("label"),
            inputs,
            *keep_cols,
        )


class Model(Protocol):
    """A fitted model of log price."""

    preparation: Preprocessor

    def predict(
        self, prepared_df: DataFrame, output_col: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Score the output of `preparation.apply`, returning `keep_cols` and the prediction as `output_col`."""


def with_predictions(
    df: DataFrame, models: Mapping[str, Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and one prediction per model in one pass. Consecutive models reuse shared preprocessing."""
    input_cols, preprocessor = df.columns, None
    for position, (name, model) in enumerate(models.items(), start=1):
        prediction_cols = list(models)[: position - 1]
        if model.preparation is not preprocessor:
            df = model.preparation.apply(
                df.select(*input_cols, *prediction_cols) if prediction_cols else df
            )
            preprocessor = model.preparation
        df = model.predict(
            df,
            name,
            [*keep_cols, *prediction_cols] if position == len(models) else ["*"],
        )
    return df


def fit_preprocessor(
    train_df: DataFrame,
    amenities: AmenityComponents | None = None,
    with_indicators: bool = False,
) -> Preprocessor:
    """Compute exact medians and category codes from the training data. Indicators and components are never null."""
    train_df = pack_amenities(train_df)
    numeric_cols = existing_columns(train_df, NUMERIC_FEATURES)
    categorical_cols = existing_columns(train_df, CATEGORICALS)
    medians, dictionary_df = run_concurrently(
        train_df.sparkSession,
        lambda: column_medians(train_df, numeric_cols),
        lambda: categories.fit_dictionary(train_df, categorical_cols),
    )
    indicator_names = (
        packed_names(train_df, PACKED_INDICATORS) if with_indicators else []
    )
    feature_names = [
        *numeric_cols,
        *indicator_names,
        *packed_names(train_df, PACKED_COMPONENTS),
    ]
    return Preprocessor(
        {name: medians.get(name, 0.0) for name in feature_names},
        categorical_cols,
        dictionary_df,
        amenities,
    )


def log_transform_skewed(df: DataFrame) -> DataFrame:
    """Replace the skewed counts with ln(1 + x)."""
    return df.withColumns(
        {name: log1p(name) for name in existing_columns(df, SKEWED_FEATURES)}
    )
