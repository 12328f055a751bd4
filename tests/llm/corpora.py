"""Small synthetic corpora, including edge cases that every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Output and intermediate column names. Operators must tolerate input columns with these names.
CONFLICTING_COLUMNS = (
    "id variant score size rank count start root digest window host path copies n_shingles n_words "
    "component_id removed findings _key _found _result _size _class _values _features"
).split()


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return null, empty and very long texts, a huge word, duplicate rows and ids, and a null id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, random_text(9004, 60_000)),
        (9005, "x" * 30_000),
        (9006, "Ünï cöde ÉCOLE 漢字 😀 \x00 nul"),
        (9007, random_text(9007, 60)),
        (9007, random_text(9007, 60)),
        (9008, random_text(9008, 60)),
        (9008, random_text(9009, 60)),
        (None, random_text(9010, 60)),
        (9011, None),
    ]


def make_documents_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    ids, texts = ([row[i] for row in documents] for i in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def assert_preserves_columns(
    result: DataFrame, source: DataFrame, *added_columns: str
) -> None:
    """Assert that `result` keeps the source columns and types and adds only `added_columns`."""
    assert sorted(result.columns) == sorted({*source.columns, *added_columns})
    assert {field for field in source.dtypes if field[0] not in added_columns} <= set(
        result.dtypes
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))
