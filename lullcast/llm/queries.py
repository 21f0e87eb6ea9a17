"""Queries that run each operator with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from lullcast.llm import bpe
from lullcast.llm.documents import read_table, text_or_empty
from lullcast.llm.exact_dedup import mark_exact_duplicates
from lullcast.llm.line_dedup import remove_boilerplate_lines
from lullcast.llm.main_text import extract_main_text, train_labeller
from lullcast.llm.near_dedup import mark_near_duplicates
from lullcast.llm.packing import split_into_pieces, pack_pieces
from lullcast.llm.quality import sample_target_examples, mark_quality
from lullcast.llm.token_files import read_token_files, write_token_files
from lullcast.llm.tokenizing import RANKS_FILE, TOKENIZER_FILE, vocabulary_path
from lullcast.llm.toxicity import score_toxicity, train_toxicity
from lullcast.sources.workspace import new_scratch_path


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID of the document to keep."""
    documents = read_table(spark, data_dir, "documents")
    marked = mark_exact_duplicates(
        documents.withColumn("text_sha256", sha2(text_or_empty(), 256))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    n_chars = length(text_or_empty()).cast("bigint").alias("n_chars")
    return cleaned.select("doc_id", "source", "text", n_chars, "removed_lines")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% similarity of their five-word shingles."""
    marked = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), min_percent=85
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(documents, vocabulary_path(TOKENIZER_FILE))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_path(RANKS_FILE))
    round_tripped = bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks
    )
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return round_tripped.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in a new directory, then read back and checksum them."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(documents, output_dir, vocabulary_path(TOKENIZER_FILE))
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to high-quality examples and flag those resampling selects."""
    documents = read_table(spark, data_dir, "documents")
    target = sample_target_examples(documents, read_table(spark, data_dir, "labels"))
    return mark_quality(documents, target).select(
        "doc_id", "kept", "log_weight", "sampling_key"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding navigation, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_labeller(pages))
    return extracted.select("page_id", "url", "text", "n_chars")
