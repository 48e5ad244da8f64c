import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from marketloom.llm.addressable_codes import DirectlyAddressableCodes, encode
from marketloom.llm.queries import stored_token_ids
from marketloom.llm.token_store import TokenStore
from marketloom.llm.tokenizing import Encoder, get_tokenizer_path
from tests.brute_force.basics import read
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, create_df
from tests.support import rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　́",
    " ",
    " ",
    *"aΣİ語😀.1'",
    "'s",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


def expected_rows(docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids_per_doc = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for _, text in docs
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc[0], offset, len(ids), ids.tobytes())
        for doc, offset, ids in zip(docs, offsets, ids_per_doc, strict=False)
    ]


@pytest.mark.parametrize(
    ("name", "splits"),
    [("byte_bpe_50k", True), ("word_bpe_49k", True), ("byte_bpe_50k", False)],
)
def test_per_word_encoding_matches_full_text_encoding(name, splits):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(f"{name}.json"))
    if not splits:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    encoder = Encoder(tokenizer.to_str(), end_id=7)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
            | st.text()
            | st.none(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        expected_ids = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts[1:]
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts, "string")[1:])
        ] == expected_ids

    assert_encodings_match()


@pytest.mark.parametrize("widths", [None, [32], [1, 2, 3, 26], [8, 8, 8, 8]])
@pytest.mark.parametrize("count", [0, 1, 512, 3000])
def test_codes_support_point_lookups_and_range_reads(widths, count):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    words = encode(values, widths)
    codes = DirectlyAddressableCodes(lambda offset, size: words[offset : offset + size])
    assert [codes.values(index)[0] for index in range(len(codes))] == values.tolist()
    assert (
        codes.values(count // 3, count // 2).tolist()
        == values[count // 3 :][: count // 2].tolist()
    )
    with pytest.raises(IndexError):
        codes.values(count)


def test_small_values_compress_well_and_point_lookup_reads_few_words():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000).astype(
        np.uint32
    )
    words, read_sizes = encode(values), []
    codes = DirectlyAddressableCodes(
        lambda offset, size: read_sizes.append(size) or words[offset : offset + size]
    )
    assert words.nbytes < 1.1 * len(values)
    read_sizes.clear()
    assert codes.values(int(np.flatnonzero(values == 50_000)[-1]))[0] == 50_000
    assert sum(read_sizes) < 60


def test_store_orders_documents_by_id_and_supports_random_access(spark, place, path):
    generator = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        generator.text(150_000),
        *(generator.text(length) for length in range(80)),
    ]
    docs = [(-(2**63), "twice"), (-(2**63), "twice"), *enumerate(texts)]
    store = TokenStore(spark, place("a store"))
    store.write(
        documents(spark, [(None, "no id"), *reversed(docs)]), path, 2, file_tokens=300
    )
    # Simulate a truncated orphan file left by a task that failed mid-write.
    Path(place("a store"), "files", "unlisted.dac").write_bytes(b"cut")
    expected = expected_rows(docs, path)
    assert rows(store.documents()) == expected

    token_ids = np.frombuffer(b"".join(row[-1] for row in expected), "<u4").tolist()
    positions = sorted(
        {*range(0, len(token_ids), 997), *range(len(token_ids) - 700, len(token_ids))}
    )
    positions_df = create_df(
        spark, zip([*positions, 0, -1, len(token_ids), None]), "position long"
    )
    assert rows(store.tokens_at(positions_df)) == [
        (position, token_ids[position]) for position in positions
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, place, path):
    store = TokenStore(spark, place("store"))
    store.write(documents(spark, []), path, 2)
    assert store.documents().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "a")]), path, 2)


def test_sample_documents_round_trip(spark, data_root, path):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read(data_root / "sf0.001", "documents")
    )
    expected = [(*row, zlib.crc32(ids)) for *row, ids in expected_rows(docs, path)]
    assert rows(stored_token_ids(spark, str(data_root / "sf0.001"))) == expected
