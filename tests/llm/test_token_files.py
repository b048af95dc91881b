"""Tests for per-word encoding against the underlying tokenizer, and for token file round trips."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import queries
from pricewright.llm.token_files import (
    TokenSequenceDataset,
    read_token_files,
    write_token_files,
)
from pricewright.llm.tokenizing import TextEncoder, default_tokenizer_path
from tests.llm.corpus import (
    encode_token_ids,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" \n" * 12,
    *"a.," * 5,
    *"'éàß緑🙂1!\0\u180e",
    "the",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return TextEncoder(Path(os.environ["TOKENIZER_DIR"], request.param).read_text())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_round_trips_edge_case_rows(spark, tmp_path):
    rows = [(-4, "one two three"), (1, None), (2, ""), (3, "! !"), (3, "! !")]
    rows += [(5, "a long text " * 30_000), (None, "end")]
    docs_df = with_conflicting_columns(table(spark, rows[::-1]))
    write_token_files(
        docs_df,
        f"{tmp_path}/ids",
        default_tokenizer_path(),
        0,
        sequence_length=4,
        batch_sequences=50,
    )
    actual = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    expected = [encode_token_ids(text, 0) for _, text in rows]
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(ids) for ids in expected]
    ).tolist()


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_random_access_reads_are_zero_copy(spark, tmp_path, end_id):
    rows = [(doc_id, "some words " * doc_id) for doc_id in range(40)]
    output_dir = f"{tmp_path}/ids"
    write_token_files(
        table(spark, rows),
        output_dir,
        default_tokenizer_path(),
        end_id,
        sequence_length=16,
        batch_sequences=3,
    )
    (tmp_path / "ids" / "shard-0000000-0.arrows").write_bytes(
        b"what a lost task might leave behind"
    )

    dataset = TokenSequenceDataset(output_dir)
    allocated_before = pa.total_allocated_bytes()
    sequences = [dataset[i] for i in reversed(range(len(dataset)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(16, 16)}
    tokens = [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ]
    assert tokens == [
        token for _, text in rows for token in encode_token_ids(text, end_id)
    ]


def test_handles_empty_input_and_rejects_existing_directory(spark, tmp_path):
    write_token_files(table(spark, []), f"{tmp_path}/ids", default_tokenizer_path(), 0)
    assert (
        read_token_files(spark, f"{tmp_path}/ids").count()
        == len(TokenSequenceDataset(f"{tmp_path}/ids"))
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, []), f"{tmp_path}/ids", default_tokenizer_path(), 0
        )


def test_token_file_index_query_matches_reference(spark, small_tables):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(encode_token_ids(row["text"], 0), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_index(spark, small_tables).collect()))
        == expected
    )
