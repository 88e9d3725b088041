"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import string
import zlib
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, pre_tokenizers

from forecourt.llm.arrays import (
    from_blobs,
    sizes_to_offsets,
    concat_ranges,
    chunk_text_batches,
    to_blobs,
    to_lists,
)
from forecourt.llm.words import is_whitespace

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, token_ids array<int>"

_PORTION_BYTES = 4 << 20
_CACHED_WORDS = 1_500_000
# In scripts without spaces a word can be a whole paragraph, so an entry limit alone does not bound the cache size.
_CACHED_BYTES = 64 << 20
_WORDS_PER_CALL = 100
_CLOSING_MARKS = ".,;:!?"
_PROBE = "A word,  the Word's.\nend!? x;\tétude: 12.5 (b)... "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the ids into chunks of ``max_tokens`` plus a remainder.

    ``start`` is the chunk's token offset within its document. ``ids_crc32`` is the checksum of ``token_ids`` as
    little-endian 32-bit integers, so a loader can verify them. Executors do not need a copy of the tokenizer file.

    Null or empty text produces one chunk containing only ``eos_id``. Rows are encoded independently, so null and
    duplicate document ids pass through unchanged. Other columns are ignored, and empty input produces no chunks.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in chunk_text_batches(batches, _PORTION_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            yield _chunk_token_ids(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_tokens,
            )
        # Python workers are reused, so free this task's word cache rather than hold the memory through later stages.
        del encoder
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(encode_partition, PIECE_SCHEMA)


def load_task_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Tokenizer wrapper that caches token ids per word when they do not depend on the surrounding text.

    If ``special_as_text`` is set, special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        self._tokenizer = load_task_tokenizer(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._split = (
            _split_keeping_whitespace
            if _uses_byte_level_pretokenizer(self._tokenizer)
            else _split
        )
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        self._by_word = (
            self._encode_words(pa.array([_PROBE]))[0].tobytes()
            == self._singly([_PROBE])[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without adding special tokens, and each text's offset into them."""
        if self._by_word:
            return self._encode_words(texts)
        return from_blobs(self._singly(texts.fill_null("").to_pylist()), np.int32)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = self._split(texts)
        encoded = words.dictionary_encode()
        ids, offsets = from_blobs(self._look_up(encoded.dictionary), np.int32)
        codes = encoded.indices.to_numpy()
        sizes = np.diff(offsets)[codes]
        return (
            ids[concat_ranges(offsets[codes], sizes)],
            sizes_to_offsets(sizes)[text_offsets],
        )

    def _look_up(self, words: pa.Array) -> pa.ChunkedArray:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        is_alpha = pc.utf8_is_alpha(cache_misses)
        parts = [cache_hits[:0]]
        for group, encode in (
            (cache_misses.filter(is_alpha), self._together),
            (cache_misses.filter(pc.invert(is_alpha)), self._singly),
        ):
            batches = batched(group.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
            parts.append(
                pa.table(
                    {
                        "word": group,
                        "ids": pa.chunked_array(map(encode, batches), pa.binary()),
                    }
                )
            )
        new_entries = pa.concat_tables(parts).combine_chunks()
        has_capacity = (
            len(self._known) < _CACHED_WORDS and self._known.nbytes < _CACHED_BYTES
        )
        self._known = pa.concat_tables(
            [self._known if has_capacity else cache_hits, new_entries]
        )
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"]))

    def _together(self, words: Sequence[str]) -> pa.Array:
        """Encode alphabetic words as one joined string, which is twice as fast.

        Falls back to encoding them individually if end-of-word tokens do not recover the word boundaries.
        """
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )[0].ids,
            np.int32,
        )
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_blobs(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._singly(words)
        )

    def _singly(self, texts: Sequence[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [array("i", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )


class Decoder:
    """Decodes token ids to text, using a vectorised table lookup for byte-level vocabularies."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = load_task_tokenizer(tokenizer_json)
        is_byte_level = isinstance(self._tokenizer.decoder, decoders.ByteLevel)
        self._tokens = _token_bytes(self._tokenizer) if is_byte_level else None

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the sequences of ``ids`` delimited by ``offsets``, including special tokens."""
        if self._tokens is None:
            return self._tokenizer.decode_batch(
                to_lists(ids, offsets).to_pylist(), skip_special_tokens=False
            )
        data, token_offsets = from_blobs(self._tokens.take(ids))
        return [
            text.decode(errors="replace")
            for text in to_blobs(data, token_offsets[offsets]).to_pylist()
        ]


def _uses_byte_level_pretokenizer(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
    )


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token id.

    In the byte-level alphabet, printable bytes map to themselves and the rest to consecutive code points from U+0100.
    """
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    unicode_to_byte = dict(
        enumerate((code for code in range(256) if chr(code) not in alphabet), 256)
    )
    tokens = (
        tokenizer.id_to_token(id_) or "" for id_ in range(tokenizer.get_vocab_size())
    )
    return pa.array(
        (
            token.translate(unicode_to_byte).encode("latin-1")
            if alphabet.issuperset(token)
            else token.encode()
        )
        for token in tokens
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the start of each word and strip the whitespace."""
    data, text_offsets = from_blobs(texts)
    is_space = is_whitespace(data)
    words, offsets = _split_at(data, text_offsets, is_space[:-1] & ~is_space[1:])
    return pc.ascii_rtrim_whitespace(words), offsets


def _split_keeping_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of whitespace, never inside one."""
    data, text_offsets = from_blobs(texts)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    may_end_space = (
        (data <= 0x20)
        | np.roll(data == 0xC2, 1)
        | np.roll((data >= 0xE1) & (data <= 0xE3), 2)
    )
    return _split_at(data, text_offsets, ~may_end_space[:-1] & is_whitespace(data[1:]))


def _split_at(
    data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split between adjacent bytes where ``split_mask`` is true.

    Also split between a letter and trailing punctuation, so that 'word' and 'word,' share a cache entry.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask | (
        _byte_mask(data[:-1], string.ascii_letters)
        & _byte_mask(data[1:], _CLOSING_MARKS)
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_blobs(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _chunk_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_chunks = -(-n_tokens // max_tokens)
    doc_indices = np.repeat(np.arange(len(n_tokens)), n_chunks)
    chunk_indices = concat_ranges(0, n_chunks)
    lengths = np.minimum(n_tokens[doc_indices] - chunk_indices * max_tokens, max_tokens)
    offsets = sizes_to_offsets(lengths)
    little_endian_ids = ids.astype("<u4")
    checksums = [
        zlib.crc32(little_endian_ids[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": lengths,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "token_ids": to_lists(ids, offsets),
        }
    )
