"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
import re
import string
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickstrata.llm.workers import Batches, map_batches, release_memory

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
# Bytes of text per word deduplication group, and the batch sizes for passing its distinct words to the tokenizer.
_GROUP_BYTES = 12 << 20
_WORDS_PER_RUN, _RUNS_PER_CALL = 64, 256
_TOKENS_PER_BATCH = 1 << 19
# Special tokens that word splitting leaves intact, and the possible first bytes of such a token or of whitespace.
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>", re.ASCII)
_NON_WORD_START_BYTES = bytes([ord("<"), *range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize documents and return one row per piece: ``doc_id, piece, start, length, ids``.

    Each ``text`` is encoded using a ``tokenizers`` JSON file, without adding special tokens, and ``end_id`` is
    appended. Documents longer than ``max_tokens`` are split: the first piece holds any remainder and the rest are
    full. ``start`` is the piece's token offset in the document. ``ids`` holds little-endian unsigned integers of
    ``id_bytes`` bytes each; 2 is enough for a vocabulary of up to 65,536 tokens.

    Null or empty text produces only ``end_id``. Rows are processed independently, even if doc_id is null or
    duplicated. Other columns are ignored, and empty input produces empty output. Executors don't need access to
    the tokenizer file.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    if max_tokens < 1 or id_bytes not in (2, 4) or max_token_id >= 256**id_bytes:
        raise ValueError(
            "max_tokens must be positive, and id_bytes 2 or 4 and enough for every id"
        )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    return map_batches(
        texts,
        partial(
            _split_into_pieces,
            broadcast_definition,
            max_tokens,
            end_id,
            f"<u{id_bytes}",
        ),
        from_arrow_schema(_PIECE_SCHEMA),
    )


class WordwiseEncoder:
    """Encoder that matches ``Tokenizer.encode`` but tokenizes each distinct word in a batch of texts only once.

    A plain byte-level tokenizer never merges across the boundary before a space that precedes a visible character,
    or between a letter and following punctuation, so texts can safely be split there. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._is_plain = (
            isinstance(pre_tokenizer, ByteLevel)
            and (
                pre_tokenizer.use_regex,
                pre_tokenizer.add_prefix_space,
                self._tokenizer.normalizer,
            )
            == (True, False, None)
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                _SPECIAL_TOKEN_PATTERN.fullmatch(token.content)
                and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
        )
        # Each character of a byte-level token represents one input byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if not self._is_plain:
            yield from (self._ids([text.decode()]) for text in texts)
            return
        text_buffer = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        words, text_boundaries = _dictionary_encode_words(text_buffer, text_offsets)
        ids, token_offsets = self._encode_each(words.dictionary)
        for word_indices in np.split(words.indices.to_numpy(), text_boundaries[1:-1]):
            stops = token_offsets[word_indices + 1]
            counts = stops - token_offsets[word_indices]
            yield ids[
                np.repeat(stops - counts.cumsum(), counts) + np.arange(counts.sum())
            ]

    def _encode_each(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets. Space-separated words are encoded in runs."""
        if not len(words):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
        is_run_start = ~_word_boundary_mask(np.frombuffer(data, np.uint8, offsets[-1]))[
            offsets
        ]
        is_run_start[:-1] |= np.diff(offsets) < 2
        is_run_start[::_WORDS_PER_RUN] = True
        runs = pa.LargeStringArray.from_buffers(
            is_run_start.sum() - 1, pa.py_buffer(offsets[is_run_start]), data
        )
        run_batches = (
            runs[start : start + _RUNS_PER_CALL].to_pylist()
            for start in range(0, len(runs), _RUNS_PER_CALL)
        )
        ids = np.concatenate([self._ids(batch) for batch in run_batches])
        return ids, np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, side="right"
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )


def _dictionary_encode_words(
    text_buffer: bytes, text_offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of concatenated texts, and the word position of each text boundary."""
    data = np.frombuffer(text_buffer, np.uint8)
    is_boundary = _word_boundary_mask(data)
    is_boundary[1:-1] |= _byte_membership_mask(
        data[:-1], string.ascii_letters.encode()
    ) & _byte_membership_mask(data[1:], b".,:;!?\n")
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(text_buffer)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking spaces followed by a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_byte_membership_mask(
        data[1:], _NON_WORD_START_BYTES
    )
    return is_boundary


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def _split_into_pieces(
    definition: Broadcast, max_tokens: int, end_id: int, id_type: str, batches: Batches
) -> Batches:
    pieces, buffered_tokens = [], 0
    for doc_id, text_ids in _encode_documents(definition, batches):
        ids = np.append(text_ids, end_id).astype(id_type)
        for piece_index, stop in enumerate(
            range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
        ):
            start = max(stop - max_tokens, 0)
            pieces.append(
                (doc_id, piece_index, start, stop - start, ids[start:stop].tobytes())
            )
        buffered_tokens += len(ids)
        if buffered_tokens >= _TOKENS_PER_BATCH:
            yield pa.record_batch(list(zip(*pieces, strict=True)), schema=_PIECE_SCHEMA)
            pieces, buffered_tokens = [], 0
    if pieces:
        yield pa.record_batch(list(zip(*pieces, strict=True)), schema=_PIECE_SCHEMA)


def _encode_documents(
    definition: Broadcast, batches: Batches
) -> Iterator[tuple[int | None, np.ndarray]]:
    # Each task has one core, so extra tokenizer threads would only add memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or WordwiseEncoder(definition.value)
        cumulative_bytes = (
            pc.binary_length(batch["text"]).to_numpy().cumsum(dtype=np.int64)
        )
        group_ids = (
            cumulative_bytes
            * (cumulative_bytes[-1] // _GROUP_BYTES + 1)
            // (cumulative_bytes[-1] + 1)
        )
        for start, length in zip(
            *np.unique(group_ids, return_index=True, return_counts=True)[1:],
            strict=True,
        ):
            release_memory()
            group = batch.slice(start, length)
            yield from zip(
                group["doc_id"].to_pylist(),
                encoder.encode(group["text"].to_pylist()),
                strict=True,
            )
