"""Test whole-table queries against reference SQL and tokenizer libraries, and on empty tables."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from lullcast.llm import queries
from lullcast.llm.__main__ import JOBS, main
from lullcast.statements import build_statement
from tests.llm.corpus import (
    reference_token_ids,
    make_edge_case_rows,
    connect_duckdb_documents,
    write_corpus,
)
from tests.llm.test_bpe import TIKTOKEN
from tests.support import (
    assert_rows,
    assert_matches_sql,
    data_folder,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def sample():
    folder = data_folder("sf0.001")
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return folder, table["doc_id"].to_pylist(), table["text"].to_pylist()


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "texts_without_boilerplate", "near_duplicates"]
)
def test_query_matches_reference_sql(spark, name):
    folder = data_folder("sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        connect_duckdb_documents(folder),
        build_statement(name),
    )


@pytest.mark.parametrize("name", ["exact_duplicates", "texts_without_boilerplate"])
def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, name):
    rows = make_edge_case_rows() + [
        (n, f"one\nline {n % 7}", f"site {n % 10}") for n in range(20, 60)
    ]
    folder = write_corpus(tmp_path, documents=rows)
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        connect_duckdb_documents(folder),
        build_statement(name),
    )


def test_bpe_round_trip_digests_match_tiktoken(spark, sample):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    folder, doc_ids, texts = sample
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(text),
        )
        for doc_id, text, token_ids in zip(
            doc_ids, texts, map(TIKTOKEN.encode_ordinary, texts)
        )
    ]
    result_df = queries.bpe_round_trip(spark, folder)
    assert_rows(result_df, "doc_id n_tokens ids_sha256 decoded_sha256", expected)


def test_token_file_and_packed_piece_checksums_match_reference(spark, sample):
    folder, doc_ids, texts = sample
    token_bytes = dict(zip(doc_ids, reference_token_ids(texts)))
    stored_df = queries.token_file_contents(spark, folder)
    assert_rows(
        stored_df,
        "doc_id ids_crc32",
        zip(token_bytes, map(zlib.crc32, token_bytes.values())),
    )
    columns = "doc_id", "start", "length", "ids_crc32", "sequence_id"
    pieces = collect_sorted_rows(queries.packed_pieces(spark, folder), *columns)
    for doc_id, start, length, checksum, _ in pieces:
        assert checksum == zlib.crc32(
            token_bytes[doc_id][4 * start : 4 * (start + length)]
        )
    total_tokens = sum(map(len, token_bytes.values())) // 4
    assert sum(piece[2] for piece in pieces) == total_tokens
    assert len({piece[4] for piece in pieces}) <= total_tokens // 2048 + 2


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_empty_output(spark, tmp_path, job):
    main([job, "--tables", write_corpus(tmp_path), "--out", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()
