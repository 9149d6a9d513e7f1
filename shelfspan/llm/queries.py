"""Queries that run each operator on a full table with production settings and compact output.

Each takes a SparkSession and a directory of Parquet tables. Texts, spans and ids are summarized as
counts and digests, so that two runs over a corpus can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from shelfspan.llm.bpe import encode_documents
from shelfspan.llm.embedding_duplicates import group_similar_embeddings
from shelfspan.llm.inputs import read_table
from shelfspan.llm.near_duplicates import group_near_duplicates
from shelfspan.llm.packing import pack_documents
from shelfspan.llm.quality import judge_quality
from shelfspan.llm.repeated_passages import find_repeated_passages
from shelfspan.llm.token_ids import resolve_tokenizer_path
from shelfspan.llm.token_store import read_token_files, write_token_files
from shelfspan.llm.toxicity import fit_toxicity
from shelfspan.sources.scratch import new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts, Kneser-Ney perplexity and the quality verdict for each document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% `held_out` split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and summarize each document."""
    output_dir = new_scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER))
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    packed_df = pack_documents(documents, resolve_tokenizer_path(BYTE_TOKENIZER))
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and group of each embedding."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
