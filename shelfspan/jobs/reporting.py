"""Build the exploratory report from saved training tables, if the raw input is gone or changed."""

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import ENCODED_KEY
from shelfspan.operators.encoding import FittedTransforms, attach_label, separate_label
from shelfspan.operators.quality import require_valid
from shelfspan.operators.reports import build_full_cohort_report
from shelfspan.sources.builds import Build


def build_report_from_saved_tables(spark: SparkSession, location: str) -> DataFrame:
    """Build the saved train split's cohort report. Raises if it or the transforms are missing."""
    build = Build.latest(spark, location)
    train_df = build.read("train")
    transforms = FittedTransforms.load(build)
    require_valid(train_df, "The train split", ENCODED_KEY)
    return build_report_from_model_inputs(*separate_label(train_df), transforms)


def build_report_from_model_inputs(
    features: DataFrame, labels: DataFrame, transforms: FittedTransforms
) -> DataFrame:
    """Build the cohort report, in original units, from encoded features and separate labels."""
    return build_full_cohort_report(transforms.decode(attach_label(features, labels)))
