"""Convert trained trees to an MLlib model for JVM-side scoring and persistence."""

import json
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspan.models.growing import Node, Tree
from shelfspan.sources.scratch import discarding_stages, new_staging_folder

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int,"
    " leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@discarding_stages()
def as_ensemble(
    spark: SparkSession, trees: Sequence[Tree], weights: Sequence[float], n_inputs: int
) -> GBTClassificationModel:
    """Build a model whose raw prediction is the weighted sum of `trees`.

    MLlib has no public constructor for trees, so they are written in its persistence format and
    loaded back.
    """
    model_dir = new_staging_folder(spark, "ensemble")

    def write_rows(
        subdir: str, rows: list[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
        df = spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(rows, struct_type))
        )
        df.coalesce(1).write.save(f"{model_dir}/{subdir}", file_format)

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        base_fields = {
            "uid": f"trees_{uuid.uuid4().hex}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                **base_fields,
                **params,
                **extra_fields,
            }
        )

    ensemble_class = "classification.GBTClassificationModel"
    ensemble_metadata = build_metadata(
        ensemble_class, numFeatures=n_inputs, numTrees=len(trees)
    )
    write_rows("metadata", [(ensemble_metadata,)], "value string", "text")
    tree_class = "regression.DecisionTreeRegressionModel"
    write_rows(
        "treesMetadata",
        [(i, build_metadata(tree_class), w) for i, w in enumerate(weights)],
        _TREE_SCHEMA,
    )
    nodes = [
        (i, _to_mllib_node(*item))
        for i, tree in enumerate(trees)
        for item in enumerate(tree)
    ]
    write_rows("data", nodes, _NODE_SCHEMA)
    return GBTClassificationModel.read().session(spark).load(model_dir)


def _to_mllib_node(node_id: int, node: Node) -> tuple:
    """Convert a node to MLlib's storage format. Impurity is 0, as no score or gain depends on it."""
    impurity_stats = [
        float(node.n_rows),
        node.n_rows * node.value,
        node.n_rows * node.value**2,
    ]
    if node.left is None:
        split = -1.0, -1, -1, (-1, [], -1)
    else:
        split = node.gain, node.left, node.left + 1, (node.input, [node.threshold], -1)
    return node_id, node.value, 0.0, impurity_stats, node.n_rows, *split
