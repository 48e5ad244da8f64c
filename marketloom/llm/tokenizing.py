"""Tokenization with a pretrained tokenizer file, using a per-word cache to avoid re-encoding known words."""

import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marketloom.llm.tasks import BroadcastModel, WordCache, slice_by_size

ID_BYTES = 4
BLOCK_BYTES = 4 << 20
MAX_CACHED_WORDS = 600_000

VISIBLE_ASCII = bytes(range(0x21, 0x7F))
# In UTF-8, non-ASCII whitespace starts with one of these bytes.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
PUNCTUATION = ".,!?:;#%&*"
# Text is split where a byte from the first set is followed by a byte from the second.
WORD_BOUNDARIES = [
    (VISIBLE_ASCII, b"\n "),
    (ascii_lowercase.encode(), PUNCTUATION.encode()),
]
# Covers every kind of character that can be adjacent to a split point.
SPLIT_PROBE_TEXT = "It's  a b.\n c \n\nd 1 23 , . x\t é \u00a0z e \u0301f 's 語 語\n g!? h.i j,1 k;l m:n o#p q%r s&t u*v\n\nw  "


class Encoder:
    """Encodes each text as its token ids followed by ``end_id``, packed as little-endian unsigned 32-bit integers.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``. If splitting at word boundaries does
    not affect the tokenizer's pre-tokenization, each distinct word is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end = end_id.to_bytes(ID_BYTES, "little")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text. Nulls are treated as empty strings."""
        for row_slice in slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), BLOCK_BYTES
        ):
            block = texts[row_slice].fill_null("")
            if not self._splits_at_words:
                yield from (self._ids(text) + self._end for text in block.to_pylist())
                continue
            words, first_word_indices = _split_into_words(block)
            dict_encoded = words.dictionary_encode()
            ids_per_word = map(
                self._known.__getitem__,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
            offsets, ids = _get_arrow_buffers(
                pa.array(list(ids_per_word), pa.large_binary()).take(
                    dict_encoded.indices
                )
            )
            yield from (
                ids[start:stop].tobytes() + self._end
                for start, stop in pairwise(offsets[first_word_indices].tolist())
            )

    def _ids(self, text: str) -> bytes:
        return array(
            "I",
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        ).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because each Spark task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known(self) -> WordCache:
        return WordCache(self._ids, MAX_CACHED_WORDS)

    @cached_property
    def _splits_at_words(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def split_words(text: str) -> list[str]:
            return _split_into_words(pa.array([text]))[0].to_pylist()

        def pre_tokenize(*texts: str) -> list[str]:
            texts = (
                texts if normalizer is None else map(normalizer.normalize_str, texts)
            )
            return [
                pre_token
                for text in texts
                for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)
            ]

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.lstrip or token.rstrip or len(split_words(token.content)) > 1
            for token in added_tokens
        ):
            return False
        return pre_tokenize(SPLIT_PROBE_TEXT) == pre_tokenize(
            *split_words(SPLIT_PROBE_TEXT)
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: BroadcastModel
) -> Iterator[tuple[int, bytes]]:
    """Yield each row's ``doc_id`` and the packed token ids of its ``text``. Runs inside a Spark task."""
    for batch in batches:
        yield from zip(
            batch["doc_id"].to_pylist(),
            encoder.value.encode(batch["text"]),
            strict=True,
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> BroadcastModel:
    """Broadcast an :class:`Encoder`. Only the driver needs the tokenizer file, which holds a fixed vocabulary."""
    return BroadcastModel(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, and the index of each text's first word followed by the total word count.

    Texts are split at ``WORD_BOUNDARIES`` and before each space that precedes a non-whitespace character.
    """
    text_offsets, data = _get_arrow_buffers(texts.cast(pa.large_binary()))
    raw_bytes = data.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    for before, after in WORD_BOUNDARIES:
        is_boundary[1:-1] |= match_bytes(before)[:-1] & match_bytes(after)[1:]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & ~match_bytes(
        bytes(range(0x21)) + WHITESPACE_LEAD_BYTES
    )[1:]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(raw_bytes)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _get_arrow_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's value offsets, rebased to 0, and its data bytes."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
