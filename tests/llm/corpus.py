"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lullcast.llm.tokenizing import TOKENIZER_FILE, vocabulary_path
from tests.samples import make_arrow_table, make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, html string, url string"

# Intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "key row rank slot slots block count value name place parts rows run site line lines node "
    "group tile component digest sketch signature label leads identity earlier a.b"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed word frequency distribution."""
    syllables = "ta ri mo ne ul sa ké or bi lu".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))

    return " ".join(
        generate_word() + rng.choice([""] * 10 + [",", "."]) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows that cover edge cases.

    Includes null, empty, blank and very long texts; null, extreme and duplicate ids; and
    duplicate rows.
    """
    rng = random.Random(0)
    long_text = generate_text(rng, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "one"),
        (5, "Twice the very same row, with more than five words."),
        (5, "Twice the very same row, with more than five words."),
        (6, "one id"),
        (6, "but two texts"),
        (None, "no id"),
        (None, "one"),
        (7, long_text),
        (8, long_text[:-1] + "!"),
        (
            -(2**63) + 1,
            "日本語のテキスト 🙂 e\u0301 \u00a0 \u2003x\x00y İ <|endoftext|> it's  ",
        ),
        (2**63 - 1, "a" * 5000),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, ...) tuples. Later fields are optional."""
    return make_dataframe(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with intermediate columns and `output_columns`."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that column names are unique and the values in CONFLICTING_COLUMNS are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_corpus(output_dir, **tables: list) -> str:
    """Write the three corpus tables as Parquet. Those missing from `tables` are written empty."""
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect_duckdb_documents(data_dir: str):
    """Open a DuckDB connection with a view over the documents table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute(f"create view documents as from '{data_dir}/documents.parquet'")
    return connection


def reference_token_ids(texts, tokenizer_file: str = TOKENIZER_FILE) -> list[bytes]:
    """Encode each full text with the tokenizers library; return its ids plus EOS as bytes."""
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    token_ids = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 0], "<u4").tobytes() for ids in token_ids]
