"""Save and load models as a folder of plain tables that any engine can read.

`saved_models`      model, intercept, saved_rmse
`saved_numerics`    feature, fill_value, and the linear term: take_log, center, spread, weight
`saved_categories`  feature, category, tree_code, and the linear weight
`saved_trees`       one row per node; the root is 1 and the children of n are 2n and 2n + 1

Models trained by this package add `saved_parameters` and `saved_metrics` (model, name, value), `saved_inputs` (the
feature order) and `amenity_components`. A fully grown forest may be too large to load from `saved_trees`, so it also
stores the two tables used for prediction, `forest_tops` and `forest_parts`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nightrate.columns import CATEGORICALS
from nightrate.models.components import AmenityComponents
from nightrate.models.ensemble import TreeEnsemble
from nightrate.models.forest import Forest, ForestSettings
from nightrate.models.linear import LinearModel, NumericTerm
from nightrate.models.preparation import Preprocessor
from nightrate.models.trees import LEAF, Tree
from nightrate.operators.reshape import add_missing_columns
from nightrate.operators.sizing import collect_bounded, materialize_summary
from nightrate.session import map_concurrently, run_concurrently
from nightrate.sources.tables import TableFolder, create_local_dataframe

FOREST = "forest"
BOOSTED = "boosted"

MAX_MODELS = 1_000
MAX_INPUTS = 100_000
# Limit on the total node count of trees that are sent to every task, about 200 MB.
MAX_NODES = 5_000_000

MODELS_SCHEMA = "model string, intercept double, saved_rmse double"
NAMED_VALUES_SCHEMA = "model string, name string, value double"
NUMERICS_SCHEMA = "feature string, fill_value double, take_log boolean, center double, spread double, weight double"
INPUTS_SCHEMA = "numerics array<string>, categoricals array<string>"
NODES_SCHEMA = (
    "tree int, node bigint, is_leaf boolean, feature string, threshold double, node_value double, cover bigint, "
    "impurity double"
)
ZERO_TERM = NumericTerm(take_log=False, center=0.0, spread=1.0, weight=0.0)


@dataclass(frozen=True)
class SavedModel:
    """A model with its test RMSE in log price, parameters and metrics, as recorded at training time."""

    model: LinearModel | TreeEnsemble | Forest
    rmse: float
    parameters: Mapping[str, float | None] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)


def save_model(folder: TableFolder, name: str, saved_model: SavedModel) -> None:
    """Overwrite the model in `folder`. Tree models are named FOREST or BOOSTED; any other name is treated as linear."""
    spark = folder.spark
    model = saved_model.model
    preprocessor = saved_model.model.preparation
    tables, terms, nodes_df, intercept = (
        {},
        {},
        create_local_dataframe(spark, [], NODES_SCHEMA),
        0.0,
    )
    named_values = {
        "saved_parameters": dict(saved_model.parameters),
        "saved_metrics": saved_model.metrics,
    }
    match model:
        case LinearModel():
            terms, intercept = model.terms, model.intercept
        case TreeEnsemble():
            nodes_df = _build_node_table(spark, model.trees, preprocessor.tree_inputs)
            intercept = model.intercept
        case Forest():
            nodes_df, tables = model.nodes(), {
                "forest_tops": model.tops,
                "forest_parts": model.parts,
            }
            named_values["saved_parameters"] |= asdict(model.settings)

    numeric_rows = [
        (feature, fill_value, *terms.get(feature, ZERO_TERM))
        for feature, fill_value in preprocessor.fills.items()
    ]
    tables |= {
        "saved_models": create_local_dataframe(
            spark, [(name, intercept, saved_model.rmse)], MODELS_SCHEMA
        ),
        "saved_inputs": create_local_dataframe(
            spark,
            [(list(preprocessor.fills), preprocessor.categoricals)],
            INPUTS_SCHEMA,
        ),
        "saved_numerics": create_local_dataframe(spark, numeric_rows, NUMERICS_SCHEMA),
        "saved_categories": add_missing_columns(
            preprocessor.dictionary, {"weight": "double"}
        ).fillna(0.0),
        "saved_trees": nodes_df.select(lit(name).alias("model"), "*"),
    }
    for table_name, values in named_values.items():
        tables[table_name] = create_local_dataframe(
            spark, [(name, *item) for item in values.items()], NAMED_VALUES_SCHEMA
        )
    if preprocessor.amenities:
        tables["amenity_components"] = preprocessor.amenities.to_table(spark)
    map_concurrently(
        spark, lambda table_name: folder.write(table_name, tables[table_name]), tables
    )


def load_models(
    folder: TableFolder, model_names: Sequence[str] | None = None
) -> dict[str, SavedModel]:
    """Load models keyed by name, optionally filtered to `model_names`. Tree models without trees are skipped."""
    model_filter = col("model").isin(*model_names) if model_names else lit(True)
    has_parts = folder.has("forest_parts")
    node_filter = model_filter & (col("model") != FOREST) if has_parts else model_filter
    models, numerics, nodes, dictionary_df, parameters, metrics = run_concurrently(
        folder.spark,
        lambda: collect_bounded(
            folder.read("saved_models").filter(model_filter), MAX_MODELS, "saved models"
        ),
        lambda: collect_bounded(
            folder.read("saved_numerics"), MAX_INPUTS, "saved inputs"
        ),
        lambda: collect_bounded(
            folder.read("saved_trees").filter(node_filter), MAX_NODES, "saved nodes"
        ),
        lambda: materialize_summary(folder.read("saved_categories")),
        lambda: _load_named_values(folder, "saved_parameters"),
        lambda: _load_named_values(folder, "saved_metrics"),
    )
    numerics = {row["feature"]: row for row in numerics.to_pylist()}
    preprocessor = _preparation(
        folder,
        {name: row["fill_value"] for name, row in numerics.items()},
        dictionary_df,
    )

    loaded_models = {}
    for row in models.sort_by("model").to_pylist():
        name, intercept = row["model"], row["intercept"]
        if name not in (FOREST, BOOSTED):
            terms = {
                feature: NumericTerm(*map(term_row.get, NumericTerm._fields))
                for feature, term_row in numerics.items()
            }
            model = LinearModel(preprocessor, intercept, terms)
        elif name == FOREST and has_parts:
            values = (
                parameters[name][setting.name] for setting in fields(ForestSettings)
            )
            settings = ForestSettings(
                *(None if value is None else int(value) for value in values)
            )
            model = Forest(
                preprocessor,
                folder.read("forest_tops"),
                folder.read("forest_parts"),
                settings,
            )
        elif trees := _trees_from_nodes(nodes, name, preprocessor.tree_inputs):
            model = TreeEnsemble(
                preprocessor,
                intercept,
                trees,
                1 / len(trees) if name == FOREST else 1.0,
            )
        else:
            continue
        loaded_models[name] = SavedModel(
            model, row["saved_rmse"], parameters.get(name, {}), metrics.get(name, {})
        )
    return loaded_models


def load_model(folder: TableFolder, name: str) -> SavedModel:
    """Load one model by name, raising FileNotFoundError if it has not been saved."""
    if loaded_models := load_models(folder, [name]):
        return loaded_models[name]
    raise FileNotFoundError(f"No model named {name} is saved in {folder.root}.")


def _load_named_values(
    folder: TableFolder, table_name: str
) -> dict[str, dict[str, float | None]]:
    """Load a NAMED_VALUES_SCHEMA table as {model: {name: value}}, or an empty dict if the table is missing."""
    values_by_model = {}
    for row in (
        collect_bounded(
            folder.read(table_name), MAX_INPUTS, "saved figures"
        ).to_pylist()
        if folder.has(table_name)
        else ()
    ):
        values_by_model.setdefault(row["model"], {})[row["name"]] = row["value"]
    return values_by_model


def _preparation(
    folder: TableFolder, fill_values: dict[str, float], dictionary_df: DataFrame
) -> Preprocessor:
    inputs_df = folder.read_optional("saved_inputs")
    loadings_df = folder.read_optional("amenity_components")
    numeric_cols, categorical_cols = (
        (sorted(fill_values), CATEGORICALS) if inputs_df is None else inputs_df.first()
    )
    amenities = (
        None if loadings_df is None else AmenityComponents.from_table(loadings_df)
    )
    return Preprocessor(
        {name: fill_values[name] for name in numeric_cols},
        categorical_cols,
        dictionary_df,
        amenities,
    )


def _trees_from_nodes(
    nodes: pa.Table, model_name: str, feature_names: Sequence[str]
) -> list[Tree]:
    """Rebuild a model's trees from the node table. Sorting by node ID puts each tree in level order."""
    model_nodes = nodes.filter(pc.field("model") == model_name).sort_by(
        [("tree", "ascending"), ("node", "ascending")]
    )
    is_leaf = model_nodes["is_leaf"].to_numpy()
    feature_indices = (
        pc.index_in(model_nodes["feature"], pa.array(feature_names))
        .fill_null(LEAF)
        .to_numpy()
    )
    if (feature_indices[~is_leaf] == LEAF).any():
        raise ValueError(
            f"The trees of {model_name} split on a feature that is not among the saved inputs."
        )
    arrays = (
        np.where(is_leaf, LEAF, feature_indices).astype(np.intp),
        np.where(is_leaf, np.inf, model_nodes["threshold"].to_numpy()),
        model_nodes["node_value"].to_numpy(),
        model_nodes["cover"].to_numpy(),
    )
    roots = np.flatnonzero(model_nodes["node"].to_numpy() == 1)
    return [
        Tree(*tree_arrays)
        for tree_arrays in zip(
            *(np.split(array, roots)[1:] for array in arrays), strict=True
        )
    ]


def _build_node_table(
    spark: SparkSession, trees: Sequence[Tree], feature_names: Sequence[str]
) -> DataFrame:
    rows = []
    for tree_id, tree in enumerate(trees):
        for node_id, feature, threshold, value, cover, *impurity in zip(
            tree.numbers(), *tree.arrays(), strict=True
        ):
            split = (
                (True, "", 0.0)
                if feature == LEAF
                else (False, feature_names[feature], threshold)
            )
            rows.append(
                (
                    tree_id,
                    node_id,
                    *split,
                    value,
                    cover,
                    impurity[0] if impurity else None,
                )
            )
    return create_local_dataframe(spark, rows, NODES_SCHEMA)
