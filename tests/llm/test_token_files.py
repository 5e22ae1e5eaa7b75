import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from closebook.llm import queries, range_coder, tokenizing
from closebook.llm.token_files import read_token_files, write_token_files
from closebook.llm.tokenizing import (
    PieceEncoder,
    WordEncoder,
    broadcast_encoder,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import values
from tests.support.rows import read_rows

VOCABULARY = get_tokenizer_path(queries.VOCABULARY)
FRAGMENTS = [
    *"ab'sE1.!  \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301\u0323\u0344éİΣ電😀\0\u1100\u1161",
    "<|endoftext|>",
    "'ll",
]


@pytest.fixture(scope="module", params=[queries.VOCABULARY, "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, PieceEncoder(tokenizer.to_str())


@settings(
    deadline=None,
    database=None,
    max_examples=300,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_piece_encoding_matches_full_text_encoding(
    tokenizer_and_encoder, monkeypatch, texts
):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 3000)
    tokenizer, encoder = tokenizer_and_encoder
    ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        chunk.tolist() for chunk in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_encoder_matches_tokenizer_on_latin_greek_and_cyrillic_letter_pairs(
    tokenizer_and_encoder,
):
    tokenizer, encoder = tokenizer_and_encoder
    letters = [
        chr(code)
        for code in (*range(0x41, 0x132), 0x3A3, *range(0x400, 0x460))
        if chr(code).isalpha()
    ]
    text = " ".join(first + second for first in letters for second in letters)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_word_fast_path_applies_only_when_token_ids_are_unchanged():
    baseline, with_normalizer, with_added_token = (
        Tokenizer.from_file(VOCABULARY) for _ in range(3)
    )
    with_normalizer.normalizer = normalizers.Replace("ij", "y")
    with_added_token.add_tokens(["rdw"])
    pieces = pa.array([" Wordwide", "\nÉté", " it's", " word\n", " 12"])
    assert WordEncoder(baseline).takes(pieces).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]
    for tokenizer in (
        with_normalizer,
        with_added_token,
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")),
    ):
        assert not WordEncoder(tokenizer).takes(pieces).any()


def test_rejects_tokenizer_with_context_across_whitespace(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="across white space"):
        broadcast_encoder(spark, str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize("count", [0, 1, 128, 129, 300_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 49_408, range_coder.MAX_VOCABULARY_SIZE])
def test_range_coder_round_trip(count, vocabulary):
    ids = np.random.default_rng(count).integers(vocabulary, size=count)
    ids[count // 2 :] = vocabulary - 1
    assert np.array_equal(
        range_coder.decode(range_coder.encode(ids, vocabulary), count, vocabulary), ids
    )


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(range_coder.encode(ids.ravel(), 50_000)) / ids.size

    first, second = np.random.default_rng(1).integers(32, size=(2, 400_000))
    assert 5 < bits_per_id(first) < 5.6
    assert bits_per_id(np.column_stack([first, 32 + first])) < 4
    assert (
        bits_per_id(np.column_stack([first, 32 + second, 64 + (first ^ second)])) < 5.2
    )


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        range_coder.encode(np.array([5]), 5)


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir, many_partitions):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    encodings = Tokenizer.from_file(VOCABULARY).encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    expected, start = [], 0
    for row, ids in zip(
        rows, (np.array([*encoding.ids, 2], "<u4") for encoding in encodings)
    ):
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.stored_tokens(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_across_file_splits(
    spark, tmp_path, many_partitions, configure
):
    texts = edge_case_texts() + [
        (doc_id, generate_text(doc_id, 200)) for doc_id in range(40)
    ]
    docs = with_conflicting_columns(documents(spark, texts), "record", "ids", "start")
    write_token_files(
        docs, str(tmp_path / "out [1]"), VOCABULARY, end_id=60_000, block_ids=1500
    )
    configure({"spark.sql.files.maxPartitionBytes": "9000"})
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    start = 0
    for doc_id, text in sorted(
        texts, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        expected.append(
            (
                start,
                doc_id,
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 60_000],
            )
        )
        start += len(expected[-1][-1])
    assert (
        values(
            read_token_files(spark, str(tmp_path / "out [1]")), "start", "doc_id", "ids"
        )
        == expected
    )


def test_detects_corrupt_and_missing_files(spark, tmp_path):
    write_token_files(
        documents(spark, {1: generate_text(1, 300)}),
        str(tmp_path / "out"),
        VOCABULARY,
        end_id=2,
    )
    [token_file] = (tmp_path / "out").glob("*.tok")
    copy_dir = shutil.copytree(
        tmp_path / "out",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("*.tok", "*.crc"),
    )
    with pytest.raises(ValueError, match="manifest"):
        read_token_files(spark, str(copy_dir))

    # Flip one bit to simulate corruption.
    content = bytearray(token_file.read_bytes())
    content[200] ^= 1
    (copy_dir / token_file.name).write_bytes(content)
    with pytest.raises(Exception, match="fail their checksum"):
        read_token_files(spark, str(copy_dir)).collect()


def test_empty_input(spark):
    assert queries.store_tokens(documents(spark, {})).collect() == []
