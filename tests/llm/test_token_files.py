import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from legwork.errors import LegworkError, MissingInputError
from legwork.llm.planes import PlaneCodec
from legwork.llm.queries import table, token_stream
from legwork.llm.token_files import read_token_index, read_tokens, write_tokens
from legwork.llm.tokenizing import Encoder
from tests import support
from tests.llm.corpus import documents, prose
from tests.support import get_data_dir, rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_expected_token_stream(docs, tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    start = 0
    stream = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stream.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return stream


@given(st.lists(st.integers(0, (1 << 17) - 1), max_size=40), st.sampled_from([1, 8]))
def test_plane_codec_round_trip(ids, plane_bits):
    codec = PlaneCodec(17, plane_bits)
    frames = codec.compress(np.array(ids, np.uint32))
    assert len(frames) == {1: 17, 8: 3}[plane_bits]
    assert codec.decompress(frames, len(ids)).tolist() == ids


def test_per_word_encoding_matches_full_text_encoding(spark):
    word_encoder, text_encoder = (
        Encoder(spark, get_tokenizer_path(WORD_BPE), by_word)
        for by_word in (True, False)
    )
    edge_cases = st.sampled_from([*" \n\x0b\x1c\xa0J\u030cΣ", "'s", "<|endoftext|>"])

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(edge_cases | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        actual, expected = (
            encoder.encode([t.encode() for t in texts])
            for encoder in (word_encoder, text_encoder)
        )
        assert [part.tolist() for part in actual] == [
            part.tolist() for part in expected
        ]

    assert_encodings_match()
    with pytest.raises(ValueError, match="word by word"):
        Encoder(spark, get_tokenizer_path(BYTE_BPE), by_word=True)


@pytest.mark.parametrize(("name", "plane_bits"), [(WORD_BPE, 8), (BYTE_BPE, 1)])
def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, tmp_path, name, plane_bits
):
    rng = random.Random(0)
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a tie"),
        (3, "b"),
        (3, "b"),
        (4, "é 猫 🙂"),
    ]
    docs += [(5, prose(rng, 60_000)), *((n, prose(rng, 30)) for n in range(6, 40))]
    encoder = Encoder(spark, get_tokenizer_path(name), name == WORD_BPE)
    path = str(tmp_path)
    with support.settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 500}):
        layout = {"plane_bits": plane_bits, "block_ids": 100, "shard_ids": 300}
        write_tokens(documents(spark, docs), path, encoder, 2, **layout)
    assert read_token_index(spark, path).count() > 4
    assert rows(read_tokens(spark, path).drop("file")) == build_expected_token_stream(
        docs, name
    )
    with pytest.raises(LegworkError, match="already"):
        write_tokens(documents(spark, docs), path, encoder, 2)


def test_range_read_skips_other_chunks_and_full_read_detects_corruption(
    spark, tmp_path
):
    docs = [(n, prose(random.Random(n), 200)) for n in range(6)]
    encoder = Encoder(spark, get_tokenizer_path(WORD_BPE))
    write_tokens(documents(spark, docs), str(tmp_path), encoder, 2, block_ids=64)
    (shard,) = (tmp_path / "shards").iterdir()
    # Intentionally corrupt the first chunk.
    shard.write_bytes(shard.read_bytes()[:20] + b"oops" + shard.read_bytes()[24:])
    expected = build_expected_token_stream(docs, WORD_BPE)
    range_df = read_tokens(spark, str(tmp_path), expected[2][1] + 1, expected[4][1])
    assert rows(range_df.drop("file")) == expected[2:4]
    with pytest.raises(PythonException, match="ZstdError"):
        read_tokens(spark, str(tmp_path)).collect()


def test_rows_with_equal_sort_keys_are_written_by_multiple_tasks(spark, tmp_path):
    docs = sorted((7, prose(random.Random(n), 10)) for n in range(400))
    encoder = Encoder(spark, get_tokenizer_path(WORD_BPE))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_tokens(documents(spark, docs), str(tmp_path), encoder, 2)
    assert max(map(len, rows(read_token_index(spark, str(tmp_path)), "doc_ids"))) < 100
    assert rows(
        read_tokens(spark, str(tmp_path)).drop("file")
    ) == build_expected_token_stream(docs, WORD_BPE)


@pytest.mark.parametrize("split_bytes", [4_000, 1 << 20])
def test_preserves_input_order_when_files_are_split_or_coalesced(
    spark, tmp_path, split_bytes
):
    rng, docs = random.Random(0), []
    for file_index, num_rows in enumerate([3, 60, 0, 1, 25]):
        file_docs = [
            (rng.randint(0, 30), prose(rng, 40) if n else None) for n in range(num_rows)
        ]
        columns = {
            "doc_id": [row[0] for row in file_docs],
            "text": [row[1] for row in file_docs],
        }
        file_table = pa.table(
            columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        )
        pq.write_table(
            file_table, tmp_path / f"part-{file_index}.parquet", row_group_size=10
        )
        docs += file_docs
    read_conf = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": 0,
        "minPartitionNum": 1,
    }
    encoder = Encoder(spark, get_tokenizer_path(WORD_BPE))
    path = str(tmp_path / "tokens")
    with support.settings(
        spark, {f"spark.sql.files.{key}": value for key, value in read_conf.items()}
    ):
        write_tokens(spark.read.parquet(str(tmp_path)), path, encoder, 2, order=None)
    assert rows(read_tokens(spark, path), "start", "doc_id", "ids") == [
        (start, doc_id, ids)
        for doc_id, start, _, ids in build_expected_token_stream(docs, WORD_BPE)
    ]


def test_missing_input_raises_and_empty_table_round_trips(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_tokens(spark, str(tmp_path))
    write_tokens(
        documents(spark, []),
        str(tmp_path),
        Encoder(spark, get_tokenizer_path(WORD_BPE)),
        2,
    )
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_dataset_token_stream_matches_reference_tokenizer(spark):
    docs = rows(table(spark, get_data_dir("sf0.001"), "documents"), "doc_id", "text")
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in build_expected_token_stream(docs, WORD_BPE)
    ]
    assert rows(token_stream(spark, get_data_dir("sf0.001")).drop("file")) == expected
