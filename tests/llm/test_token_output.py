import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthcast.llm import queries, token_output, tokenising
from hearthcast.llm.token_output import read_tokens, write_tokens
from hearthcast.llm.token_shards import Shard, required_bits, pack, unpack, write_shard
from hearthcast.llm.tokenising import Encoding
from hearthcast.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def compute_expected_tokens(
    rows: list[tuple], path: str, end_id: int = 1
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (
            row[0],
            tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [end_id],
        )
        for row in rows
    ]
    encoded.sort(key=lambda row: (row[0] is None, row[0] or 0))
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [(doc_id, offset, ids) for (doc_id, ids), offset in zip(encoded, offsets)]


def compute_expected_checksums(rows: list[tuple]) -> list[tuple]:
    encoded = compute_expected_tokens(rows, get_tokenizer_path())
    return [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in encoded
    ]


@settings(deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_bit_packing_is_little_endian_and_round_trips(bits, values):
    ids = [value % (1 << bits) for value in values]
    packed = pack(np.array(ids, np.uint32), bits)
    expected = sum(value << bits * index for index, value in enumerate(ids))
    assert packed == expected.to_bytes((len(ids) * bits + 7) // 8, "little")
    assert unpack(packed, bits, len(ids)).tolist() == ids


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [required_bits(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 8_191), max_size=30), max_size=8),
    st.integers(1, 20),
)
def test_shard_supports_random_access_by_document(doc_tokens, block_size):
    buffer = io.BytesIO()
    write_shard(
        buffer,
        [(index, np.array(ids, np.uint16)) for index, ids in enumerate(doc_tokens)],
        13,
        block_size,
    )
    shard = Shard(buffer)
    assert [
        shard.document(index).tolist() for index in reversed(range(len(doc_tokens)))
    ] == doc_tokens[::-1]
    with pytest.raises(ValueError, match="not a complete"):
        Shard(io.BytesIO(buffer.getvalue()[:-1]))


@pytest.mark.parametrize(
    "name, end_id, by_word, bits",
    [(queries.TOKENIZER_FILE, 1, True, 16), ("byte_bpe_50k.json", 70_000, False, 17)],
)
def test_edge_case_rows_round_trip(
    spark, tmp_path, monkeypatch, name, end_id, by_word, bits
):
    monkeypatch.setattr(tokenising, "REMEMBERED_WORDS", 100)
    monkeypatch.setattr(token_output, "_CHUNK_BYTES", 2_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "e ́ é ΟΔΟΣ İ it 's ^ x^2 a<|endoftext|>b",
        generate_text(0, 30_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    rows += [(-i, generate_text(i, i)) for i in range(1, 60)]
    encoding = Encoding.from_file(get_tokenizer_path(name), end_id, by_word)
    output_dir = str(tmp_path / "token ids")
    manifest = write_tokens(
        with_conflicting_columns(documents(spark, rows)),
        output_dir,
        encoding,
        n_shards=5,
        block_ids=100,
    )

    assert_rows(
        read_tokens(spark, output_dir),
        compute_expected_tokens(rows, get_tokenizer_path(name), end_id),
    )
    assert (
        encoding.bits == bits
        and manifest.count() == len(list(Path(output_dir).glob("*.tokens"))) == 5
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), output_dir, encoding)


def test_sample_checksums_ignore_orphaned_shard_from_failed_task(
    spark, sample, tmp_path
):
    report = queries.packed_tokens(spark, sample, str(tmp_path))
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"half a shard")
    assert_rows(
        report, compute_expected_checksums(read_sample_rows(sample, "documents"))
    )


def test_shard_count_scales_with_document_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_output, "DOCUMENTS_PER_SHARD", 10)
    rows = [(doc_id, generate_text(doc_id, 3)) for doc_id in range(90)]
    assert_rows(
        queries.export_tokens(documents(spark, rows), str(tmp_path)),
        compute_expected_checksums(rows),
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/manifest").select("n_documents"), [(10,)] * 9
    )


def test_word_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda words: np.zeros(len(words), np.uint64))
    )
    texts = ["Two words,\nor Three.", ""]
    encode = Encoding.from_file(get_tokenizer_path(), 1, by_word=True).encoder()
    expected = [
        ids[:-1]
        for _, _, ids in compute_expected_tokens(
            list(enumerate(texts)), get_tokenizer_path()
        )
    ]
    assert encode([text.encode() for text in texts]).to_pylist() == expected


def test_per_word_encoding_matches_full_text_encoding():
    encode_by_word, encode_full_text = (
        Encoding.from_file(get_tokenizer_path(), 1, by_word).encoder()
        for by_word in (True, False)
    )
    fragments = st.sampled_from([*"AaSs'.,?^1É \n\t\u00a0\u0301", "<|endoftext|>"])

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(fragments, max_size=30).map(lambda parts: "".join(parts).encode()),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        assert encode_by_word(texts) == encode_full_text(texts)

    assert_encodings_match()


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoding.from_file(get_tokenizer_path("byte_bpe_50k.json"), 1, by_word=True)


def test_empty_table(spark):
    assert queries.export_tokens(documents(spark, [])).count() == 0
