"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from shelfspan.sources.small import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One two",
    "one  TWO\n",
    "a\0 a a\0\0 a",
    "line\nline\n\n \nline\r\nline",
    "x" * 5000,
    "la " * 3000,
    "no break  wide\u0085next 　   x\x1c \x1fy",
    "日本語のテキスト😀" * 20,
    "İstanbul ΟΔΟΣ Straße é ́a ÉCOLE it's I'LL 12345",
    "#*$%&|<> a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> x</w>",
    "  leading and trailing  \n\n\nnewlines \n ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *"kept n_words start starts ends ids score n row root node shard kind family digest".split(),
    *"secrets removed length piece first weight leaf toxic file component_id".split(),
    "a.b",
]


def generate_text(rng: random.Random, n_words: int, prefix: str = "w") -> str:
    """Generate random text with roughly Zipf-distributed words, as in natural language."""
    return " ".join(
        number_to_word(int(3000 ** rng.random()), prefix) for _ in range(n_words)
    )


def number_to_word(number: int, prefix: str = "w") -> str:
    return prefix + str(number).translate(str.maketrans("0123456789", "aeioulmnrs"))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = number_to_word(rng.randrange(10**9), "x")
    return " ".join(words)


def assign_random_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Key texts by random IDs, including negative values and values beyond 32 bits."""
    return dict(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


def make_documents_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    rows = [(doc_id, text, "en") for doc_id, text in texts.items()]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def make_dirty_df(df: DataFrame) -> DataFrame:
    """Add an exact duplicate and a null-ID copy of every row, plus conflicting columns."""
    id_col = df.columns[0]
    null_id_df = df.selectExpr(f"CAST(NULL AS BIGINT) AS {id_col}", *df.columns[1:])
    extra_columns = [
        f"map('k', 1) AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.union(null_id_df).union(df).coalesce(4).selectExpr("*", *extra_columns)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.toArrow().to_pylist()
    result = {row[df.columns[0]]: tuple(row[name] for name in columns) for row in rows}
    assert len(result) == len(rows)
    return result
