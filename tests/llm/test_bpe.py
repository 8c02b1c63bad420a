from __future__ import annotations

import json
import struct
from hashlib import sha256
from itertools import groupby
from unicodedata import ucd_3_2_0

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import bpe, queries
from skyledger.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "\n",
    "\x85",
    "\u0301",
    "İΣ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return queries.tokenizer_path().with_name(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def codec(path):
    return bpe.Codec(path.read_text(encoding="utf-8"))


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_merges_by_rank_then_position_and_skips_stale_entries():
    merges = {(1, 2): 0, (0, 1): 1, (0, 0): 2, (0, 12): 3}, [12, 10, 20, 30]
    assert bpe.merge_symbols([0, 1, 2], *merges) == [30]
    assert bpe.merge_symbols([0, 0, 0], *merges) == [20, 0]
    assert bpe.merge_symbols([0, 0, 1, 2], *merges) == [20, 12]
    assert bpe.merge_symbols([], *merges) == []


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.one_of(st.text(), st.sampled_from(TEXT_FRAGMENTS))).map("".join))
def test_codec_matches_reference_on_arbitrary_text(codec, library, text):
    ids = codec.encode(pa.array([text]))
    assert (ids[0].as_py(), codec.decode(ids)[0].as_py()) == reference_round_trip(
        library, text
    )


def test_encoding_matches_reference_across_unicode_versions(codec, library):
    chars = [
        chr(codepoint)
        for codepoint in range(0x1F000)
        if not 0x3400 <= codepoint < 0xF900
    ]
    version_groups = groupby(chars, key=lambda char: ucd_3_2_0.category(char) == "Cn")
    texts = [
        " ".join(f"a{char}\u0301{char}!" for char in group)
        for _, group in version_groups
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encode_then_decode_matches_reference_on_edge_cases(spark, path, library):
    texts = [*EDGE_CASE_TEXTS * 2, generate_prose(1, 250_000), "ab" * 50_000]
    df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    ).coalesce(1)
    actual = bpe.decode_ids(bpe.encode_texts(df, path), path).collect()
    assert [row[-2:] for row in actual] == [
        reference_round_trip(library, text) for text in texts
    ]
    assert bpe.encode_and_decode(df.limit(0), path).isEmpty()


def test_decoding_matches_reference_on_unknown_ids_and_invalid_utf8(
    spark, path, library
):
    id_lists = [None, [], [127], [64, 10**6, None, -1, 65]]
    df = create_local_df(
        spark, [{"token_ids": ids} for ids in id_lists], "token_ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode_ids(df.coalesce(1), path).collect()]
    assert decoded == ["", "", library.decode([127]), library.decode([64, 65])]


def test_rejects_unsupported_tokenizer_config(path):
    config = json.loads(path.read_text())
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.Codec(json.dumps(config))


def test_token_digests_query_matches_reference(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_path()))
    expected = []
    for row in queries.read_table(spark, corpus_dir, "documents").collect():
        ids, decoded = reference_round_trip(tokenizer, row.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        digests = [sha256(payload).hexdigest() for payload in payloads]
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(queries.token_digests(spark, corpus_dir).collect()) == sorted(
        expected
    )
