"""Helpers for building small synthetic document tables for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th er an ing tion re ed ly wh sh ou ble".split(),
    "de": "sch ung keit ber ein ach tz pf ü ß ge zu".split(),
    "fr": "eau é aux oi ier ment que ç è elle ai eux".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ÉCOLE İstanbul ΣΟΦΟΣ é 日本語 🙂  wide gap\x85end \x00\x1f",
    "x" * 3000,
    "la " * 2000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    result found keys row block piece data content first score size count label side member
    word bits
""".split()


def generate_text(n_words: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_document_table(texts, ids=None, langs=None, sources=None) -> pa.Table:
    nulls = [None] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    columns = [
        ids or range(len(texts)),
        texts,
        langs or nulls,
        sources or nulls,
        lengths,
    ]
    return pa.table(
        dict(zip(DOCUMENTS_SCHEMA.names, map(list, columns))), DOCUMENTS_SCHEMA
    )


def documents(spark: SparkSession, texts, **columns) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, **columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()
