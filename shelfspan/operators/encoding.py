"""Encoding of feature rows as model inputs, using transforms fitted on the training split only."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import (
    ENCODED_FLAGS,
    ENCODED_KEY,
    ENCODED_LABEL,
    ENCODED_WEEK,
    FLAG_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    OTHER_LEVEL,
    WEEK,
)
from shelfspan.functions.sql_text import (
    double,
    quote_identifier,
    to_aliased_columns,
    concat_matching_names,
    string,
    explode_structs,
)
from shelfspan.operators.categories import LEVELS_SCHEMA, select_frequent_levels
from shelfspan.operators.quality import require_non_empty, require_valid
from shelfspan.operators.scaling import (
    CLIP_RANGE,
    SCALING_SCHEMA,
    FeatureStats,
    apply_scaling,
    collect_feature_stats,
    compute_scaling_statistics,
    undo_scaling,
)
from shelfspan.session import run_concurrently
from shelfspan.sources.builds import Build
from shelfspan.sources.small import collect_bounded, create_local_df

SCALING_TABLE = "scaling_info"
LEVELS_TABLE = "categorical_info"

# Each retained level becomes a column. If this limit is exceeded, lower the coverage thresholds.
MAX_INDICATORS = 20_000


@dataclass(frozen=True)
class FittedTransforms:
    """Scaling statistics and retained categorical levels that training and scoring must share."""

    scales: list[FeatureStats]
    levels: dict[str, list[str]]
    clip_range: Sequence[float] | None = CLIP_RANGE

    @classmethod
    def fit(
        cls, train_df: DataFrame, clip_range: Sequence[float] | None = CLIP_RANGE
    ) -> FittedTransforms:
        """Fit on materialised feature rows, raising if there are none or a statistic is not finite."""
        require_non_empty(train_df, "The train split")
        scales, levels = run_concurrently(
            train_df.sparkSession,
            [
                lambda: collect_feature_stats(compute_scaling_statistics(train_df)),
                lambda: _collect_levels(select_frequent_levels(train_df)),
            ],
        )
        transforms = cls(scales, levels, clip_range)
        _validate_transforms(*transforms._tables(train_df.sparkSession))
        return transforms

    @classmethod
    def load(cls, build: Build) -> FittedTransforms:
        """Load the scaling and levels tables from a build, raising if either is missing or invalid."""
        stats_df = build.read(SCALING_TABLE)
        levels_df = build.read(LEVELS_TABLE)
        _validate_transforms(stats_df, levels_df)
        clip_range = build.notes["clip_range"]
        return cls(
            collect_feature_stats(stats_df),
            _collect_levels(levels_df),
            clip_range and tuple(clip_range),
        )

    def save(self, build: Build) -> None:
        stats_df, levels_df = self._tables(build.spark)
        build.write(SCALING_TABLE, stats_df.coalesce(1))
        build.write(LEVELS_TABLE, levels_df.coalesce(1))
        build.notes["clip_range"] = self.clip_range

    @property
    def fingerprint(self) -> str:
        """A hash for checking whether a saved model or table was built with these transforms.

        The statistics are rounded because their last digits vary with summation order.
        """
        rounded_stats = [
            f"{s.feature} {s.mean_stat:.7g} {s.spread:.7g}" for s in self.scales
        ]
        return hashlib.sha256(
            repr((rounded_stats, self.indicators, self.clip_range)).encode()
        ).hexdigest()

    @property
    def indicators(self) -> dict[str, str]:
        """The SQL condition for each one-hot indicator, by name. `OTHER_LEVEL` has no indicator."""
        conditions = {
            f"{column}_is_{level}": f"{quote_identifier(column)} <=> {string(level)}"
            for column, levels in self.levels.items()
            for level in levels
        }
        return dict(sorted(conditions.items()))

    @property
    def input_names(self) -> list[str]:
        """The names of the encoded model input columns, in code-point order."""
        return sorted([*NUMERIC_COLUMNS, *ENCODED_FLAGS, *self.indicators])

    def encode(self, features_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Scale numeric columns, one-hot encode levels, and cast flags and any label to 0 or 1.

        The output columns depend only on the transforms, never on the data. Columns in `carry` are
        passed through.
        """
        keyed_df = features_df.selectExpr("*", f"{WEEK} AS {ENCODED_WEEK}")
        flag_exprs = (
            dict(zip(ENCODED_FLAGS, FLAG_COLUMNS, strict=True)) | self.indicators
        )
        if LABEL in features_df.columns:
            flag_exprs[ENCODED_LABEL] = LABEL
        return apply_scaling(
            keyed_df, self.scales, clip_range=self.clip_range
        ).selectExpr(
            *ENCODED_KEY,
            *carry,
            *NUMERIC_COLUMNS,
            *(
                f"int({condition}) AS {quote_identifier(name)}"
                for name, condition in flag_exprs.items()
            ),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Convert encoded, labelled rows back to features. Clipping and binning are not reversed."""

        def decode_level_sql(column: str) -> str:
            level_exprs = (
                f"if({quote_identifier(f'{column}_is_{level}')} = 1, {string(level)}, NULL)"
                for level in self.levels[column]
            )
            return f"coalesce({', '.join([*level_exprs, string(OTHER_LEVEL)])}) AS {column}"

        flag_names = zip(
            [*ENCODED_FLAGS, ENCODED_LABEL], [*FLAG_COLUMNS, LABEL], strict=True
        )
        return undo_scaling(encoded_df, self.scales).selectExpr(
            *ENCODED_KEY,
            *NUMERIC_COLUMNS,
            *map(decode_level_sql, self.levels),
            *(f"{encoded_name} = 1 AS {name}" for encoded_name, name in flag_names),
        )

    def list_indicators(self, encoded_df: DataFrame) -> DataFrame:
        """Collapse the indicators into one column listing the active ones, to give a fixed schema."""
        indicators = self.indicators
        active_names_expr = concat_matching_names(
            {name: f"{quote_identifier(name)} = 1" for name in indicators}
        )
        other_cols = [name for name in encoded_df.columns if name not in indicators]
        position = other_cols.index(ENCODED_FLAGS[-1]) + 1
        return encoded_df.selectExpr(
            *other_cols[:position],
            f"{active_names_expr} AS indicators",
            *other_cols[position:],
        )

    def coverage(self, features_df: DataFrame, by: str) -> DataFrame:
        """Count the rows clipped or binned into `OTHER_LEVEL`, per feature and value of `by`."""
        altered_conditions = dict.fromkeys(
            (scale.feature for scale in self.scales), "false"
        )
        if self.clip_range:
            low, high = map(double, self.clip_range)
            altered_conditions = {
                s.feature: f"{s.z_score} NOT BETWEEN {low} AND {high}"
                for s in self.scales
            }
        for column, levels in self.levels.items():
            level_literals = ", ".join(map(string, levels)) or "NULL"
            altered_conditions[column] = (
                f"({quote_identifier(column)} IN ({level_literals})) IS NOT TRUE"
            )

        count_exprs = {
            name: f"count_if({condition})"
            for name, condition in altered_conditions.items()
        }
        unpivot_expr = explode_structs(
            {
                "feature": string(name),
                "n_rows": "n_rows",
                "n_altered": quote_identifier(name),
                "share_altered": f"{quote_identifier(name)} / n_rows",
            }
            for name in count_exprs
        )
        totals_df = features_df.groupBy(by).agg(
            *to_aliased_columns({"n_rows": "count(*)", **count_exprs})
        )
        return totals_df.selectExpr(by, unpivot_expr)

    def _tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return (
            create_local_df(spark, self.scales, SCALING_SCHEMA),
            create_local_df(spark, self.levels.items(), LEVELS_SCHEMA),
        )


def separate_label(encoded_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into feature and label DataFrames. Both keep the join key, as rows are unordered."""
    return encoded_df.drop(ENCODED_LABEL), encoded_df.select(
        *ENCODED_KEY, ENCODED_LABEL
    )


def attach_label(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join the labels back onto the features, reversing `separate_label`."""
    return features_df.join(labels_df, ENCODED_KEY)


def _collect_levels(levels_df: DataFrame) -> dict[str, list[str]]:
    exploded_df = levels_df.selectExpr(
        "column_name", "posexplode_outer(values_to_keep) AS (position, level)"
    )
    rows = sorted(collect_bounded(exploded_df, "kept levels", MAX_INDICATORS))
    levels_by_column = {row.column_name: [] for row in rows}
    for row in rows:
        if row.level is not None:
            levels_by_column[row.column_name].append(row.level)
    return levels_by_column


def _validate_transforms(stats_df: DataFrame, levels_df: DataFrame) -> None:
    # The standard deviation of a single training row is null, so treat it as 0.
    filled_stats_df = stats_df.selectExpr(
        "* EXCEPT (std_stat)", "zeroifnull(std_stat) AS std_stat"
    )
    require_valid(filled_stats_df, SCALING_TABLE, ["feature"])
    require_valid(levels_df, LEVELS_TABLE, ["column_name"])
