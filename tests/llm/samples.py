"""Small test corpora. All text defined here is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = ["key", "row", "count", "size", "start", "score", "_salt"]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic words, some containing uppercase or non-ASCII letters."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "sü", "té", "Vo", "an", "ir", "ul"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace randomly chosen words in ``text`` with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> Rows:
    """Build rows covering null, blank and very long texts, duplicate rows and ids, and a null id."""
    texts = [
        None,
        "",
        " \t\r\n",
        "Ä",
        "a" * 70_000,
        generate_text(77, 40_000),
        "nul\0byte 😀 <|endoftext|> x",
    ]
    duplicate_row = (first_id + 50, generate_text(78, 80))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text(79, 60)),
        (None, generate_text(80, 60)),
    ]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def read_rows(spark: SparkSession, data_dir: str, table: str = "documents") -> Rows:
    """Read an exported Parquet table as ``(id, text)`` tuples."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return [tuple(row) for row in df.select(df.columns[0], "text").collect()]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
