"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir): `docs` is the output of the previous stage, and `sf_dir`
is the directory containing the `documents` and `labels` tables used to train the two filters.
All stages but the last preserve the columns of `docs`, including any extra ones. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from lullcast.llm.documents import apply_preserving_columns, read_table, text_or_empty
from lullcast.llm.line_dedup import remove_boilerplate_lines
from lullcast.llm.near_dedup import drop_near_duplicates
from lullcast.llm.packing import split_into_pieces, pack_pieces
from lullcast.llm.quality import sample_target_examples, mark_quality
from lullcast.llm.tokenizing import TOKENIZER_FILE, vocabulary_path
from lullcast.llm.toxicity import score_toxicity, train_toxicity
from lullcast.sources.workspace import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling. Null and empty texts are dropped."""
    target = sample_target_examples(*_read_documents_and_labels(spark, sf_dir))
    return apply_preserving_columns(
        docs, lambda df: mark_quality(df, target).filter("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with a toxicity score below 0.5. Null and empty texts are also scored."""
    model = train_toxicity(*_read_documents_and_labels(spark, sf_dir))
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources.

    Modified documents have `n_chars` recomputed and are dropped if only whitespace remains.
    All other documents pass through unchanged, even if their text is null or empty.
    """

    def clean_documents(df: DataFrame) -> DataFrame:
        is_unchanged = col("removed_lines") == 0
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        cleaned = remove_boilerplate_lines(df).withColumn("n_chars", n_chars)
        return cleaned.filter(is_unchanged | text_or_empty().rlike(r"\S"))

    return apply_preserving_columns(
        docs, clean_documents, uses=("doc_id", "text", "source", "n_chars")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest ID per cluster.

    Documents are linked when their five-word shingles are at least 80 percent similar. Texts
    without words never match, so each of their IDs is kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, checksum and sequence position.

    A null or empty text yields one piece containing only the end token ID. Use
    `assemble_sequences` to concatenate the pieces.
    """
    packed = pack_pieces(split_into_pieces(docs, vocabulary_path(TOKENIZER_FILE)))
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _read_documents_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
