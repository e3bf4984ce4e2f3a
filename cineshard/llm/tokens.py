"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cineshard.llm.arrays import (
    Words,
    iter_batch_chunks,
    byte_lengths,
    offsets_from_sizes,
    ranges,
)
from cineshard.llm.frames import AliasedTable

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 2048
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?")]#$%&*'))


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_token_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into pieces.

    Returns ``(doc_id, piece, start, length, token_ids)``. Only documents longer than ``max_tokens``
    are split, and only the last piece can be shorter than that. ``start`` is the piece's token
    offset in the document, and ``token_ids`` is a packed array of ``TOKEN_DTYPE``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to be readable on the driver.
    ``by_word`` encodes each distinct word once, which is several times faster. It produces the same
    ids only if the tokenizer discards whitespace and splits words on whitespace and punctuation.

    A null or empty text produces one piece containing only ``eos_token_id``. Each row is processed
    independently, even if its id is null or duplicated. Extra columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("a piece must have room for a token")
    table = AliasedTable(docs)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in iter_batch_chunks(batches, "text"):
            encoder = encoder or (_CachingWordEncoder if by_word else _TextEncoder)(
                tokenizer_json
            )
            token_ids, counts = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(counts), eos_token_id)
            yield _split_into_pieces(batch["doc_id"], token_ids, counts + 1, max_tokens)

    texts_df = table.rows.select(table["doc_id"].cast("bigint"), table.text()).toDF(
        "doc_id", "text"
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(counts)), pieces_per_doc)
    piece_indices = ranges(0, pieces_per_doc)
    lengths = np.minimum(counts[doc_indices] - piece_indices * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "token_ids": _as_binary(token_ids, lengths),
        }
    )


def _as_binary(token_ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack token ids into a binary array whose element ``i`` holds ``counts[i]`` tokens."""
    offsets = pa.array(
        offsets_from_sizes(counts) * TOKEN_DTYPE.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(token_ids)]
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and punctuation so "end" and "end." share a cached word."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    punct_positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    insert_positions = punct_positions[_IS_LETTER[data[punct_positions - 1]]]
    offsets = offsets_from_sizes(byte_lengths(texts))
    new_offsets = pa.array(
        offsets + np.searchsorted(insert_positions, offsets), pa.int32()
    ).buffers()[1]
    new_data = pa.py_buffer(np.insert(data, insert_positions, ord(" ")))
    return pa.Array.from_buffers(pa.string(), len(texts), [None, new_offsets, new_data])


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        encodings = (
            self.tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids_per_text = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(ids_per_text), np.array(
            [len(token_ids) for token_ids in ids_per_text]
        )


class _CachingWordEncoder(_TextEncoder):
    """Caches token ids for the first words a task sees, which tend to include the frequent ones."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(_separate_punctuation(texts))
        encoded_words = self._look_up(words.distinct.cast(pa.string())).take(
            words.codes
        )
        tokens_per_word = byte_lengths(encoded_words) // TOKEN_DTYPE.itemsize
        token_ids = np.frombuffer(
            encoded_words.buffers()[2] or b"", TOKEN_DTYPE, count=tokens_per_word.sum()
        )
        return token_ids, np.bincount(words.owners, tokens_per_word, len(texts)).astype(
            np.int64
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        indices = (
            pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        token_ids = pa.concat_arrays(
            [
                self.ids,
                *(
                    self._spell(new_words[i : i + _WORDS_PER_CALL])
                    for i in batch_starts
                ),
            ]
        )
        if len(token_ids) <= _WORD_CACHE_SIZE:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), token_ids
        return token_ids.take(indices)

    def _spell(self, words: pa.Array) -> pa.Array:
        encoding = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return _as_binary(np.array(encoding.ids, TOKEN_DTYPE), counts)
