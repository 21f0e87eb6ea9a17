"""Test token file round trips and the compact, random-access encoding of document offsets."""

import itertools
import math
import mmap
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lullcast.llm.elias_fano import EliasFano
from lullcast.llm.token_files import Shard, read_token_files, write_token_files
from lullcast.llm.tokenizing import TOKENIZER_FILE, vocabulary_path
from lullcast.session import temporary_settings
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows

TOKENIZER_PATH = vocabulary_path(TOKENIZER_FILE)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), max_size=20), st.integers(1, 40)
)
def test_elias_fano_round_trip_supports_random_access(gaps, repeats):
    values = list(itertools.accumulate(gaps * repeats))
    restored = EliasFano.from_bytes(
        EliasFano.encode(np.array(values)).to_bytes() + b"other bytes"
    )
    assert restored.select(0, len(values)).tolist() == values
    assert [restored.select(i, i + 1)[0] for i in range(len(values))] == values


def test_elias_fano_size_is_near_theoretical_minimum():
    values = np.cumsum(np.random.default_rng(1).geometric(1 / 1000, 100_000))
    bits_per_value = 8 * len(EliasFano.encode(values).to_bytes()) / len(values)
    assert bits_per_value < math.log2(1000) + 2.2


def test_rejects_decreasing_values_out_of_range_reads_and_invalid_shards():
    with pytest.raises(ValueError, match="fall"):
        EliasFano.encode(np.array([3, 2]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([3])).select(0, 2)
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(b"plain text")


@pytest.mark.parametrize(("largest", "width"), [(65_535, 2), (65_536, 4)])
def test_token_ids_use_smallest_dtype_that_fits(largest, width):
    token_bytes = pa.array(
        [np.array(ids, "<u4").tobytes() for ids in ([1, largest], [10])]
    )
    shard = Shard.from_bytes(Shard.of(0, pa.array([None, 4]), token_bytes).to_bytes())
    assert (shard.ids.itemsize, shard.doc_ids().to_pylist()) == (width, [None, 4])
    assert [document.tolist() for document in shard] == [[1, largest], [10]]


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (rng.randrange(-500, 500), generate_text(rng, n % 90)) for n in range(400)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        input_df = with_conflicting_columns(
            documents(spark, rows), "ids", "start", "content"
        )
        write_token_files(input_df, str(tmp_path), TOKENIZER_PATH, shard_tokens=5000)

    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    token_bytes = reference_token_ids(text for _, text in rows)
    token_counts = [len(doc_bytes) // 4 for doc_bytes in token_bytes]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        itertools.accumulate([0, *token_counts]),
        token_counts,
        token_bytes,
    )
    assert_rows(
        read_token_files(spark, str(tmp_path)), "doc_id start n_tokens ids", expected
    )

    manifest = spark.read.parquet(f"{tmp_path}/manifest").orderBy("number").collect()
    assert len(manifest) > 8
    with open(tmp_path / "shards" / manifest[-1].file, "rb") as file:
        shard = Shard.from_bytes(
            memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        )
    assert shard[len(shard) - 1].astype("<u4").tobytes() == token_bytes[-1]
    with pytest.raises(Exception, match="already exists"):
        write_token_files(input_df, str(tmp_path), TOKENIZER_PATH)
