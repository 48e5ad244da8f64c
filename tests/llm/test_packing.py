import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketloom.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
)
from marketloom.llm.queries import packed_documents
from marketloom.llm.tokenizing import get_tokenizer_path
from marketloom.runtime.scratch import materialize
from tests.brute_force.basics import read
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("word_bpe_49k.json")


def expected_pieces(docs, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start // capacity, start, len(
                piece := ids[start : start + capacity]
            ), piece.tobytes()


def get_sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = Counter()
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return lengths


def test_every_placement_minimises_the_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = random.Random(3)
    packer = SumOfSquaresPacker(20)
    gaps = {}
    for length in (rng.randint(1, 20) for _ in range(400)):
        candidates = [
            gaps | {key: gap - length}
            for key, gap in [*gaps.items(), (len(gaps), 20)]
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert offset == 20 - gaps.get(sequence_id, 20)
        gaps[sequence_id] = 20 - offset - length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_packer_opens_no_extra_sequences_when_total_is_known():
    packer = SumOfSquaresPacker(10, total=60)
    assert len({packer.place(length)[0] for length in [7] * 6 + [1] * 18}) == 6


def test_sequences_contain_every_token_exactly_once(spark, path):
    generator = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generator.text(20_000),
        *(generator.text(n % 40) for n in range(300)),
    ]
    docs = [*enumerate(texts), (20, texts[20])]
    pieces_df = with_conflicting_columns(
        tokenize_and_split(documents(spark, [*docs, (None, "no id")]), path, 1, 64)
    )
    packed_df = materialize(pack_sequences(pieces_df, 64, group_pieces=400))
    assert rows(packed_df, "doc_id", "piece", "start", "length", "ids") == sorted(
        expected_pieces(docs, path, 64)
    )
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths.values()) == 64 and len(lengths) <= 1.02 * lengths.total() / 64

    sequences = {row[0]: row[1:] for row in rows(assemble_sequences(packed_df))}
    for sequence_id, offset, doc_id, ids in rows(
        packed_df, "sequence_id", "offset", "doc_id", "ids"
    ):
        tokens, doc_ids, offsets = sequences[sequence_id]
        assert (
            tokens[4 * offset :].startswith(ids)
            and doc_ids[offsets.index(offset)] == doc_id
        )
    assert rows(pack_sequences(packed_df.repartition(5), 64, group_pieces=400)) == rows(
        packed_df
    )


def test_empty_input_produces_no_sequences(spark, path):
    assert assemble_sequences(
        pack_sequences(tokenize_and_split(documents(spark, []), path, 1, 8), 8)
    ).isEmpty()


def test_sample_document_packing_is_near_optimal(spark, data_root, path):
    docs = [
        (row["doc_id"], row["text"]) for row in read(data_root / "sf0.01", "documents")
    ]
    packed_df = materialize(packed_documents(spark, str(data_root / "sf0.01")))
    expected = sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(docs, path, 4096)
    )
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    lengths = get_sequence_lengths(packed_df)
    assert (
        max(lengths.values()) <= 4096
        and len(lengths) <= math.ceil(lengths.total() / 4096) + 1
    )
