"""Pipeline from raw documents to packed training sequences, built on `shelfspan.llm` operators.

Each stage takes a session, the output of the previous stage, and the data directory. All but the
last return the schema of `documents`. Each result is materialized before the next stage reads it,
so losing an executor only requires recomputing part of one stage.

Every stage accepts nulls in any column and texts of any length, and returns empty output for empty
input. Columns other than `doc_id`, `text`, `lang` and `n_chars` pass through regardless of name,
up to the last stage. Identical texts are deduplicated to the smallest id. Rows with a null id are
dropped and duplicate ids count once, except in `hide_secrets`, which processes rows independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from shelfspan.llm.inputs import read_table
from shelfspan.llm.near_duplicates import drop_near_duplicates
from shelfspan.llm.packing import pack_documents
from shelfspan.llm.quality import filter_quality
from shelfspan.llm.queries import BYTE_TOKENIZER
from shelfspan.llm.repeated_passages import remove_repeated_passages
from shelfspan.llm.secret_scan import redact_secrets
from shelfspan.llm.tasks import materialize, materialized
from shelfspan.llm.token_ids import resolve_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outside their language's perplexity range."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document. Rows are kept even if they become empty."""
    return _refresh_char_counts(remove_repeated_passages(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. All rows are kept, and null texts stay null."""
    return _refresh_char_counts(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and position. A null text yields only the EOS id."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeats),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Only the final result is retained in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage_fn) = STAGES
    for name, stage_fn in cleaning_stages:
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return final_stage_fn(spark, docs, sf_dir)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(n_chars, "n_chars"))
