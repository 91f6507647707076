"""Encode documents into chunks of token IDs with a given tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, product
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from duewatch.llm import arrays
from duewatch.llm.batches import MB, Tables, map_tables, split_tables
from duewatch.llm.frames import select_id_and_text
from duewatch.llm.texts import WordUnits

DocumentEncoder = Callable[[Tables], Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]]

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Memory budget per Python worker for caching words and their token IDs.
MEMORY_BYTES = 64 * MB

_NEW_WORD_BATCH_SIZE = 2000

# A plain word contains only Latin-1 letters. This punctuation is split from a preceding letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,;:!?")*&#$%<>'
_PLAIN_WORD = f"^[{_LETTERS}]+ $"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))

# Lookup table of UTF-8 byte pairs that end in a letter: any byte followed by an ASCII letter, or
# a two-byte Latin-1 letter.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, :128] = [chr(code).isalpha() for code in range(128)]
_ENDS_LETTER[0xC3, 128:192] = [chr(code).isalpha() for code in range(192, 256)]

# Each Python worker reuses its encoder across tasks that share the same broadcast variable.
_encoder_cache: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration: a ``tokenizers`` JSON file path and the end-of-document token ID.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently. Each
    distinct word is then encoded only once, which produces the same IDs several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def tokenize_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int
) -> DataFrame:
    """Encode each text in full, append the end ID, and split into chunks of up to ``max_tokens``.

    Returns one row per chunk with ``doc_id``, the chunk index (``piece``), its token offset in the
    document (``start``), its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers.
    Null or empty text produces only the end ID. Duplicate rows and rows with a null ID are
    processed normally. Other columns are ignored; empty input produces no rows.
    """
    encode = make_document_encoder(docs.sparkSession, vocabulary)

    def split_into_chunks(documents: Tables) -> Tables:
        for batch, ids, doc_lengths in encode(documents):
            n_chunks = -(-doc_lengths // max_tokens)
            doc_idx = arrays.parent_indices(n_chunks)
            chunk_idx = arrays.positions_in_list(n_chunks)
            chunk_lengths = np.minimum(
                doc_lengths[doc_idx] - chunk_idx * max_tokens, max_tokens
            )
            yield pa.table(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx,
                    "start": chunk_idx * max_tokens,
                    "length": chunk_lengths,
                    "ids": arrays.as_binary(
                        ids, arrays.sizes_to_offsets(chunk_lengths)
                    ),
                }
            )

    return map_tables(select_id_and_text(docs), split_into_chunks, PIECE_SCHEMA)


def make_document_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> DocumentEncoder:
    """Broadcast the tokenizer and return a function that encodes documents on executors.

    The function yields each batch with its flattened token IDs and per-document token counts. Both
    include the end ID appended to every document.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(vocabulary.path).read_bytes()
    )

    def encode(documents: Tables) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        encoder = _get_cached_encoder(tokenizer_broadcast)
        encode_texts = encoder.by_word if vocabulary.by_word else encoder.by_text
        for batch in split_tables(documents, 4 * MB if vocabulary.by_word else MB):
            ids, offsets = encode_texts(batch["text"])
            yield batch, np.insert(ids, offsets[1:], vocabulary.end_id), np.diff(
                offsets
            ) + 1

    return encode


class Encoder:
    """Encodes texts into a flat array of token IDs with per-text offsets."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Cached words and their token IDs, plus a sorted hash index of their cache positions.
        # The empty word is a sentinel with the maximum hash, so every lookup stays in bounds.
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text by passing it to the tokenizer in full."""
        encodings = self._tokenizer.encode_batch_fast(
            _decode_texts(texts), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
        return ids, arrays.sizes_to_offsets(list(map(len, id_lists)))

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, calling the tokenizer only for words with no cached form."""
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget_later_half()
        return _encode_distinct_words(WordUnits.of(texts), self._by_base_form)

    def _by_base_form(self, distinct_words: pa.Array) -> pa.Array:
        """Encode each word, normalising "Word," to "word" and "," if the tokenizer allows it."""
        if self._spelling is None:
            return self._remembered(distinct_words)
        return arrays.as_binary(
            *_encode_distinct_words(_normalize_words(distinct_words), self._remembered)
        )

    def _remembered(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token IDs in the cache, encoding and inserting any misses first."""
        hashes = WordUnits(distinct_words).each_hash()
        order = np.argsort(hashes)
        cache_indices = np.empty(len(distinct_words), np.int32)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices[order] = self._places[slots]
        is_miss = np.asarray(
            pc.not_equal(self._words.take(cache_indices), distinct_words)
        )[order]
        misses = order[is_miss]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        starts = range(0, len(misses), _NEW_WORD_BATCH_SIZE)
        new_ids = [
            self._each(new_words.slice(i, _NEW_WORD_BATCH_SIZE), self._spelling)
            for i in starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[misses])
        self._places = np.insert(self._places, slots[is_miss], cache_indices[misses])
        return self._ids.take(cache_indices)

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, as words seen first tend to be the most frequent."""
        new_size = (len(self._words) + 1) // 2
        keep_mask = self._places < new_size
        self._words, self._ids = self._words[:new_size], self._ids[:new_size]
        self._hashes, self._places = self._hashes[keep_mask], self._places[keep_mask]

    def _each(
        self, spaced_words: pa.Array, spelling: dict[int, str] | None
    ) -> pa.Array:
        """Encode each word, using the fast path for plain words if ``spelling`` is given."""
        if spelling is None:
            return self._through_tokenizer(spaced_words)
        word_strings = spaced_words.view(pa.large_string())
        is_plain = np.asarray(pc.match_substring_regex(word_strings, _PLAIN_WORD))
        other_ids = self._through_tokenizer(spaced_words.filter(~is_plain))
        plain_ids = self._through_model(spaced_words.filter(is_plain), spelling)
        indices = (
            np.where(is_plain, len(other_ids) + is_plain.cumsum(), (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([other_ids, plain_ids]).take(indices)

    def _through_tokenizer(self, spaced_words: pa.Array) -> pa.Array:
        """Run the full tokenizer on the words as one concatenated text, which is twice as fast."""
        words = _decode_texts(spaced_words)
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_ends = [end for _, end in encoding.offsets]
        offsets = np.searchsorted(
            token_ends, arrays.sizes_to_offsets(list(map(len, words))), "right"
        )
        return arrays.as_binary(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)

    def _through_model(
        self, plain_words: pa.Array, spelling: dict[int, str]
    ) -> pa.Array:
        """Call the model directly, as the normalizer and pre-tokenizer dominate the runtime."""
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word in arrays.flatten_strings(plain_words)[0].tobytes().decode().split():
            ids += [token.id for token in tokenize(word.translate(spelling))]
            offsets.append(len(ids))
        return arrays.as_binary(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """Translation table from each letter to the normalised form that the model receives.

        None unless both fast paths (base forms and plain words) match the full tokenizer's IDs for
        its added tokens and for every letter followed by a letter or punctuation mark.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return None
        letter_splits = map(
            pre_tokenizer.pre_tokenize_str, map(normalizer.normalize_str, _LETTERS)
        )
        normalized_letters = [
            "".join(piece for piece, _ in splits) for splits in letter_splits
        ]
        spelling = dict(zip(map(ord, _LETTERS), normalized_letters))
        added_tokens = map(str, self._tokenizer.get_added_tokens_decoder().values())
        words = [form for token in added_tokens for form in (token, token.capitalize())]
        words += map("".join, product(_LETTERS, _LETTERS + _PUNCTUATION))
        probes = pa.array([f"{word} ".encode() for word in words], pa.large_binary())
        fast_result = _encode_distinct_words(
            _normalize_words(probes), partial(self._each, spelling=spelling)
        )
        ids_match = arrays.as_binary(*fast_result).equals(
            self._through_tokenizer(probes)
        )
        return spelling if ids_match else None


def _encode_distinct_words(
    words: WordUnits, encode: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token IDs and per-text offsets, encoding each distinct word only once."""
    dict_array = words.each().dictionary_encode()
    ids, offsets = arrays.from_binary(
        encode(dict_array.dictionary).take(dict_array.indices), TOKEN_ID_DTYPE
    )
    return ids, offsets[words.offsets]


def _normalize_words(spaced_words: pa.Array) -> WordUnits:
    """Lowercase each word's leading ASCII capital and split punctuation from preceding letters.

    Each input word becomes a separate text in the result.
    """
    data, offsets = arrays.flatten_strings(spaced_words)
    data, starts = data.copy(), offsets[:-1]
    # Keep a capital before a possible combining accent, which might compose with only one case.
    is_capital = (data[starts] - np.uint8(ord("A")) < 26) & (data[starts + 1] <= 0xC3)
    data[starts[is_capital]] += ord("a") - ord("A")
    punct_indices = np.flatnonzero(_IS_PUNCTUATION[data])
    split_points = punct_indices[
        _ENDS_LETTER[data[punct_indices - 2], data[punct_indices - 1]]
    ]
    split_data = np.insert(data, split_points, ord(" "))
    return WordUnits(
        arrays.as_binary(split_data, offsets + np.searchsorted(split_points, offsets))
    )


def _get_cached_encoder(tokenizer_broadcast: Broadcast) -> Encoder:
    if tokenizer_broadcast not in _encoder_cache:
        _encoder_cache[tokenizer_broadcast] = Encoder(tokenizer_broadcast.value)
    return _encoder_cache[tokenizer_broadcast]


def _decode_texts(texts: pa.Array) -> list[str]:
    raw_texts = texts.fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw_texts]
