"""Assemble encoded rows into feature arrays and vectors, and partition them for training."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from shelfspan.columns import (
    CATALOGUE,
    ENCODED_KEY,
    ENCODED_LABEL,
    ENCODED_WEEK,
    PRODUCT,
    RUN_KEY,
)
from shelfspan.functions.sql_text import quote_identifier, without_codegen
from shelfspan.sources.scratch import checkpoint

FEATURES_COL = "features"

# Large enough to amortise task overhead, and small enough to keep each training pass fast.
ROWS_PER_PARTITION = 60_000


@dataclass(frozen=True, kw_only=True)
class TrainingLayout:
    """Sampling and partitioning settings for iterative training.

    Trees sample their bins per partition and the neural network averages one model per partition,
    so partitioning affects the fitted model. It is therefore determined by these settings, which
    are saved with the model, and never by the cluster size.
    """

    # Above this row count, training uses a sample of whole runs. Transforms, intercepts and scoring
    # still use all rows.
    max_fit_rows: int = 20_000_000
    partition_rows: int = ROWS_PER_PARTITION
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_fit_rows, self.partition_rows) < 1:
            raise ValueError("max_fit_rows and partition_rows must be at least 1")

    def choose(self, train: DataFrame) -> tuple[DataFrame, int]:
        """Return the training rows, downsampled by run if needed, and the partition count to use."""
        uniform_hash = xxhash64(lit("fit"), lit(self.seed), *RUN_KEY) / 2.0**64 + 0.5
        sampled_df, fraction = train, 1.0
        while (n_rows := sampled_df.count()) > self.max_fit_rows:
            fraction *= 0.99 * self.max_fit_rows / n_rows
            sampled_df = train.filter(uniform_hash < fraction)
        if not n_rows:
            raise ValueError(
                f"There is no run to fit on within {self.max_fit_rows:,} rows"
            )
        return sampled_df, math.ceil(n_rows / self.partition_rows)


def input_array_sql(inputs: Sequence[str], element_type: str = "double") -> str:
    """Return a SQL expression that combines the feature columns into one array."""
    first, *rest = (f"{element_type}({quote_identifier(name)})" for name in inputs)
    return f"array({', '.join([without_codegen(first), *rest])})"


def build_model_matrix(encoded: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Select the run ID, week, label and a dense feature array for training outside Spark.

    Feature names are stored in the array column's metadata; read them with `feature_names`.
    """
    matrix = encoded.selectExpr(
        f"concat({PRODUCT}, '_', {CATALOGUE}) AS product_catalogue_group",
        ENCODED_WEEK,
        f"{ENCODED_LABEL} AS label",
        f"{input_array_sql(inputs)} AS {FEATURES_COL}",
    )
    return matrix.withMetadata(FEATURES_COL, {"feature_names": list(inputs)})


def feature_names(matrix: DataFrame) -> list[str]:
    """Return a model matrix's feature names, which are preserved across a Parquet round trip."""
    return matrix.schema[FEATURES_COL].metadata["feature_names"]


def with_input_vector(encoded: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Add the features as a dense MLlib vector column.

    Values are cast to single precision. The low-order bits of a z-score depend on the order in
    which its statistics were summed, and could otherwise move a row across a split between fits.
    """
    vector = array_to_vector(expr(input_array_sql(inputs, "float")))
    size_metadata = {"ml_attr": {"num_attrs": len(inputs)}}
    return encoded.select("*", vector.alias(FEATURES_COL, metadata=size_metadata))


def num_aggregation_partitions(rows: DataFrame) -> int:
    """Return a partition count for fits that only sum over rows, so partitioning can't affect them."""
    n_rows = rows.count()
    return max(
        1,
        min(8, math.ceil(n_rows / ROWS_PER_PARTITION)),
        n_rows // (8 * ROWS_PER_PARTITION),
    )


def to_labelled_vectors(encoded: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return the key columns, `label` and feature vector of each row."""
    # Most indicators are 0, and the assembler makes such vectors sparse before they are shuffled.
    assembler = VectorAssembler(inputCols=[FEATURES_COL], outputCol="compact")
    return assembler.transform(with_input_vector(encoded, inputs)).selectExpr(
        *ENCODED_KEY, f"double({ENCODED_LABEL}) AS label", f"compact AS {FEATURES_COL}"
    )


def prepare_training_vectors(
    train: DataFrame, inputs: Sequence[str], layout: TrainingLayout = TrainingLayout()
) -> DataFrame:
    """Return labelled vectors for the training sample, checkpointed in deterministic key order.

    MLlib samples rows to choose bin boundaries, and matches rows to residuals by position. A fixed
    order therefore makes training reproducible and keeps it correct when a lost partition is
    recomputed. Truncating the lineage also makes the DataFrame cheap to serialise for each of the
    thousand or so stages in a fit.
    """
    rows, n_partitions = layout.choose(train)
    return checkpoint(
        repartition_deterministically(to_labelled_vectors(rows, inputs), n_partitions)
    )


def repartition_deterministically(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by product and sort within partitions, so the layout depends only on the keys."""
    return rows.repartition(n_partitions, PRODUCT).sortWithinPartitions(ENCODED_KEY)
