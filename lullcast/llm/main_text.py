"""Extract the main text of web pages by labelling their blocks with a bidirectional LSTM.

As in BoilerNet (Leonhardt, Anand and Khosla), a page is represented as a sequence of leaf blocks,
each encoded as a sparse vector of its tag path and hashed words. Context from both directions lets
the model keep a short line inside the article and drop a long comment that follows it.
"""

import random
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, lit, octet_length, xxhash64

from lullcast.llm.arrays import iter_slices
from lullcast.llm.bilstm import BiLstm, Sequences
from lullcast.llm.documents import hash_sample, to_valid_utf8
from lullcast.llm.html_blocks import Block, extract_leaf_blocks
from lullcast.llm.training_pages import LabelledPage, generate_page, label_by_markup
from lullcast.llm.words import split_tokens

MAX_SAMPLE_PAGES = 200
MAX_SAMPLE_PAGE_BYTES = 200_000
NUM_SYNTHETIC_PAGES = 2500

_PATH_FEATURES = 1 << 13
_WORD_FEATURES = 1 << 9
_HIDDEN_SIZE = 24
_STEPS = 500
_PAGES_PER_STEP = 24
_WORD_DROPOUT = 0.5


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add `text` (the newline-joined main blocks of `html`) and `n_chars`, without a shuffle.

    Null or empty pages, and pages without main blocks, produce an empty string. Malformed markup
    is parsed on a best-effort basis, and long pages are processed as a single sequence. Identical
    pages produce identical text. Other columns pass through unless an output column overwrites
    them. Empty input returns no rows.
    """

    @arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        predictions = (
            predict_main_texts(chunk.to_pylist(), labeller)
            for chunk in iter_slices(batch)
        )
        return pa.array([text for texts in predictions for text in texts], pa.string())

    extracted_df = pages.withColumn("text", main_text_udf(to_valid_utf8("html")))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def predict_main_texts(html_pages: Sequence[str], labeller: BiLstm) -> list[str]:
    """Predict the main text of one or more pages in a single batch."""
    pages = [extract_leaf_blocks(html) for html in html_pages]
    is_main = iter((labeller.probabilities(vectorize_blocks(pages)) >= 0.5).tolist())
    return ["\n".join(block.text for block in page if next(is_main)) for page in pages]


def train_labeller(
    pages: DataFrame,
    max_sample_pages: int = MAX_SAMPLE_PAGES,
    max_page_bytes: int = MAX_SAMPLE_PAGE_BYTES,
    num_synthetic_pages: int = NUM_SYNTHETIC_PAGES,
    seed: int = 0,
) -> BiLstm:
    """Train on a markup-labelled sample of `pages` and on synthetic pages built from its text.

    Collects at most `max_sample_pages` pages of at most `max_page_bytes` each to the driver. With
    empty input, the labeller learns page layouts but no vocabulary.
    """
    html_df = pages.select(to_valid_utf8("html").alias("html"))
    sample_df = hash_sample(html_df, xxhash64(lit(seed), "html"), max_sample_pages)
    sample_rows = sample_df.filter(octet_length("html") <= max_page_bytes).collect()
    parsed_pages = [
        extract_leaf_blocks(html) for html in sorted({row.html for row in sample_rows})
    ]

    texts = [block.text for page in parsed_pages for block in page]
    rng = random.Random(seed)
    prose = [text for text in texts if " " in text] or [
        "word " * count for count in range(1, 150)
    ]
    synthetic_pages = [generate_page(prose, rng) for _ in range(num_synthetic_pages)]
    return fit_labeller(
        [*filter(None, map(label_by_markup, parsed_pages)), *synthetic_pages], seed
    )


def fit_labeller(labelled_pages: Sequence[LabelledPage], seed: int = 0) -> BiLstm:
    """Train on pages with one label per block.

    Word features are dropped from about half of the pages so that the model does not rely on them.
    """
    rng = np.random.default_rng(seed)
    examples = [
        (
            vectorize_blocks([blocks], with_words=rng.random() >= _WORD_DROPOUT),
            np.array(labels),
        )
        for blocks, labels in labelled_pages
    ]
    labeller = BiLstm.untrained(_PATH_FEATURES + _WORD_FEATURES, _HIDDEN_SIZE, rng)
    labeller.fit(examples, _STEPS, _PAGES_PER_STEP, rng)
    return labeller


def vectorize_blocks(
    pages: Sequence[list[Block]], with_words: bool = True
) -> Sequences:
    """Encode each block as hashed binary path and layout features and smoothed term frequencies."""
    texts = [block.text if with_words else "" for page in pages for block in page]
    words = split_tokens(pc.utf8_lower(pa.array(texts, pa.string())))
    word_features = _PATH_FEATURES + (words.hashes() % _WORD_FEATURES).view(np.int64)
    word_weights = 1 / (np.bincount(words.owners, minlength=len(texts)) + 4)

    feature_names = [names for page in pages for names in _extract_block_features(page)]
    path_block_indices = np.repeat(
        np.arange(len(feature_names)), [len(names) for names in feature_names]
    )
    encoded_names = (
        pa.array(feature_names, pa.list_(pa.string())).flatten().dictionary_encode()
    )
    vocabulary = encoded_names.dictionary.to_pylist()
    hashes = np.array([zlib.crc32(name.encode()) for name in vocabulary], np.int64)
    path_features = hashes[encoded_names.indices.to_numpy()] % _PATH_FEATURES

    block_indices = np.append(path_block_indices, words.owners)
    sort_order = np.argsort(block_indices, kind="stable")
    return Sequences(
        np.array([len(page) for page in pages]),
        np.bincount(block_indices, minlength=len(texts)),
        np.append(path_features, word_features)[sort_order],
        np.append(np.ones(len(path_block_indices)), word_weights[words.owners])[
            sort_order
        ].astype(np.float32),
    )


def _extract_block_features(page: list[Block]) -> Iterator[tuple[str, ...]]:
    """Yield features for each block's path, size and relation to its predecessor and siblings."""
    non_link_chars = Counter()
    for block in page:
        non_link_chars[block.element.container] += len(block.text) * (
            1 - block.linked_share
        )
    total_non_link_chars = non_link_chars.total() + 1
    for prev_block, block in zip([*page[:1], *page], page):
        element = block.element
        prev_element = prev_block.element
        yield (
            *block.path,
            f"leaf {element.tag}",
            f"length {min(len(block.text).bit_length(), 10)}",
            f"linked {round(4 * block.linked_share)}",
            f"deeper {max(-3, min(element.depth - prev_element.depth, 3))}",
            f"sibling {element.container is prev_element.container}",
            f"share {int(5 * non_link_chars[element.container] / total_non_link_chars)}",
        )
