"""Tests for byte-pair encoding and token files against the Hugging Face tokenizers library."""

from __future__ import annotations

import json
import random
import struct
import tracemalloc
import zlib
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    write_data_dir,
    create_docs_df,
    make_documents,
    generate_text,
    get_tokenizer_path,
)
from tests.results import plan_of, rows, values
from trailwatch.llm import bpe, queries, token_files
from trailwatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from trailwatch.llm.tokenizing import HuggingFaceEncoder


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate adversarial texts from whitespace, combining marks and arbitrary code points."""
    rng = random.Random(4)
    fragments = [*"  \n\t\r'sStA1.é́  　\x85\x1f", "<|endoftext|>", "the", "'ll"]
    fragments += [chr(rng.randrange(0xD800)) for _ in range(8)]
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


@pytest.mark.parametrize(
    ("symbols", "expected"),
    [
        ([], []),
        ([1], [1]),
        ([1, 1, 1], [3, 1]),
        ([1, 1, 2], [1, 4]),
        ([1] * 4 + [2], [3, 1, 4]),
    ],
)
def test_merges_apply_by_lowest_rank_then_leftmost(symbols, expected):
    merges = {(1, 2): (0, 4), (1, 1): (1, 3), (3, 3): (2, 5)}
    assert bpe.apply_merges(symbols, merges) == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encoders_and_decoder_match_reference_tokenizer(name):
    texts = EDGE_CASE_TEXTS[1:] + generate_fuzz_texts(4000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = reference_token_ids(tokenizer, texts)
    codec = bpe.BytePairCodec.from_file(get_tokenizer_path(name))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert (
        HuggingFaceEncoder(codec.definition).encode(pa.array(texts)).to_pylist()
        == expected
    )
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(token_ids, False) for token_ids in expected
    ]


def test_decode_does_not_copy_texts_into_python_memory():
    codec = bpe.BytePairCodec.from_file(get_tokenizer_path(WORD_TOKENIZER))
    ids = codec.encode(pa.array(["international understanding " * 1000] * 50))
    codec.decode(ids[:1])
    tracemalloc.start()
    try:
        decoded = codec.decode(ids)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < decoded.nbytes


def test_encodes_unsplit_text_when_rules_cross_word_boundaries():
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    definition = json.dumps(config)
    texts = generate_fuzz_texts(300)
    expected = reference_token_ids(Tokenizer.from_str(definition), texts)
    for encoder_cls in (bpe.BytePairCodec, HuggingFaceEncoder):
        assert encoder_cls(definition).encode(pa.array(texts)).to_pylist() == expected

    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairCodec(json.dumps(config))


def test_round_trip_digests_match_reference_tokenizer(spark, tmp_path, mixed_bag):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc, ids in zip(
        mixed_bag, reference_token_ids(tokenizer, (doc["text"] for doc in mixed_bag))
    ):
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    result_df = queries.bpe_round_trip(spark, write_data_dir(tmp_path, mixed_bag))
    assert values(result_df) == sorted(expected)
    assert (
        "Exchange" not in plan_of(result_df)
        and plan_of(result_df).count(") ArrowEvalPython") == 1
    )


def test_byte_level_round_trip_restores_every_row(spark):
    codec = bpe.BytePairCodec.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    docs_df = create_docs_df(
        spark, make_documents(EDGE_CASE_TEXTS) * 2, clashing=["ids", "decoded"]
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, codec), codec)
    assert values(decoded_df, "decoded") == sorted(
        text or "" for text in EDGE_CASE_TEXTS * 2
    )
    malformed_ids = pa.array(
        [None, [], [64, None, -1, 10**6, 65], [127]], pa.list_(pa.int64())
    )
    assert codec.decode(malformed_ids).to_pylist() == ["", "", "ab", "�"]


def test_token_files_store_corpus_in_id_order(
    spark, tmp_path, out, mixed_bag, many_partitions
):
    docs = sorted(mixed_bag, key=lambda doc: doc["doc_id"])
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    encoded = [
        [*ids, 2]
        for ids in reference_token_ids(tokenizer, (doc["text"] for doc in docs))
    ]
    expected = [
        (
            doc["doc_id"],
            offset,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc, ids, offset in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    result_df = queries.stored_token_ids(
        spark, write_data_dir(tmp_path, mixed_bag), out=out
    )
    assert values(result_df) == expected

    files = sorted(Path(out).glob("*.bin"))
    assert len(files) > 1
    stored_tokens = np.concatenate([np.memmap(file, "<u2", "r") for file in files])
    assert stored_tokens.tolist() == [token for ids in encoded for token in ids]


def test_token_files_handle_uint32_ids_edge_case_rows_and_orphan_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    output_dir = tmp_path / "my tokens"
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    eos_id = 2**32 - 1
    docs = [
        make_document(None, "a"),
        make_document(1, None),
        *[make_document(2, generate_text(9, 1))] * 3,
    ]
    docs_df = create_docs_df(spark, docs, clashing=["ids", "part", "name"])
    manifest_df = token_files.write_token_files(
        docs_df, str(output_dir), tokenizer_path, eos_id, tokens_per_file=1
    )
    assert values(manifest_df, "first_document", "dtype") == [
        (0, "<u4"),
        (2, "<u4"),
        (4, "<u4"),
    ]

    (output_dir / "tokens-000000-0000-lost.bin").write_bytes(b"left by a lost executor")
    stored_rows = rows(
        token_files.read_token_files(spark, str(output_dir)).orderBy("start")
    )
    encoded = reference_token_ids(
        Tokenizer.from_file(tokenizer_path), (doc["text"] for doc in docs)
    )
    assert [row["doc_id"] for row in stored_rows] == [doc["doc_id"] for doc in docs]
    assert [row["ids"] for row in stored_rows] == [[*ids, eos_id] for ids in encoded]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, str(output_dir), tokenizer_path, eos_id)
