"""Batch tokenization with the `tokenizers` library, encoding each distinct segment once."""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from nadirflow.llm.vocabulary import byte_symbols
from nadirflow.llm.words import sizes_to_offsets, slice_by_size, ranges, slice_texts

# Segments are deduplicated per batch, so larger batches save more encoding work.
BATCH_BYTES = 16 << 20

_SCAN_BATCH_BYTES = 1 << 18
_SEGMENT_BATCH_SIZE = 50_000
_ENCODE_BATCH_BYTES = 50_000
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A single word of Latin or Cyrillic letters, with an optional leading space.
_PLAIN_WORD = r"\A ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+\z"


class BatchTokenizer:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    A byte-level tokenizer always starts a new word at a space followed by a visible character,
    and at a comma or full stop after a letter. Texts are split into segments at these boundaries
    and deduplicated, which leaves few to encode. Segments that are a single plain word are passed
    directly to the tokenizer's model. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so the library's threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_border = np.zeros((256, 256), dtype=bool)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._cuts = self._is_byte_level() and not any(
            map(_may_span_boundary, added_tokens)
        )
        self._symbols = np.array([*map(ord, byte_symbols())], dtype="<u2")
        if self._cuts:
            self._is_border[0x20, 0x21:] = True
            self._is_border[0x20, [*_MULTIBYTE_SPACE_LEAD_BYTES]] = False
            self._is_border[
                0x20, [token.content.encode()[0] for token in added_tokens]
            ] = False
            self._is_border[np.ix_([*ascii_letters.encode()], [*b",."])] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a uint32 array of token ids for each text; null texts yield an empty array."""
        texts = texts.cast(pa.large_string()).fill_null("")
        for batch in slice_texts(texts, BATCH_BYTES):
            segments, text_offsets = self._cut(texts[batch])
            ids, offsets, lengths = self._encode_all(segments.dictionary)
            segment_ids = segments.indices.to_numpy()
            for chunk in slice_by_size(np.diff(text_offsets), _SEGMENT_BATCH_SIZE):
                bounds = text_offsets[chunk.start : chunk.stop + 1]
                indices = segment_ids[bounds[0] : bounds[-1]]
                ends = sizes_to_offsets(lengths[indices])[bounds[1:-1] - bounds[0]]
                yield from np.split(
                    ids[ranges(offsets[indices], lengths[indices])], ends
                )

    def _is_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or self._tokenizer.normalizer is not None:
            return False
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        return expected.items() <= json.loads(pre_tokenizer.__getstate__()).items()

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return dictionary-encoded segments and per-text offsets, ending with the total count."""
        data, bounds = _get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        for start in range(0, len(data), _SCAN_BATCH_BYTES):
            block = data[start : start + _SCAN_BATCH_BYTES + 1]
            byte_pairs = block[:-1].astype(np.uint16) << 8 | block[1:]
            matches = np.flatnonzero(self._is_border.take(byte_pairs))
            # A space starts the next segment; a letter ends the previous one.
            is_boundary[start + matches + (block[matches] != 0x20)] = True
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(split_points), pa.py_buffer(data)
        segments = pa.LargeStringArray.from_buffers(len(split_points) - 1, *buffers)
        return pc.dictionary_encode(segments), np.searchsorted(split_points, bounds)

    def _encode_all(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, plus each segment's offset and token count."""
        is_word = pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & self._cuts
        offsets, lengths = np.zeros((2, len(segments)), dtype=np.int64)
        ids, total = [np.zeros(0, dtype=np.uint32)], 0
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_texts),
        ):
            indices = np.flatnonzero(mask)
            texts = segments.filter(mask)
            for batch in slice_texts(texts, _ENCODE_BATCH_BYTES):
                encoded = encode(texts[batch])
                lengths[indices[batch]] = sizes = np.fromiter(
                    map(len, encoded), dtype=np.int64
                )
                offsets[indices[batch]] = total + sizes_to_offsets(sizes)[:-1]
                ids.append(np.fromiter(chain.from_iterable(encoded), dtype=np.uint32))
                total += len(ids[-1])
        return np.concatenate(ids), offsets, lengths

    def _encode_words(self, words: pa.Array) -> list[list[int]]:
        data, bounds = _get_bytes_and_offsets(words)
        symbols = self._symbols.take(data).tobytes().decode("utf-16-le")
        byte_level_words = (
            symbols[start:end] for start, end in pairwise(bounds.tolist())
        )
        tokenized = map(self._tokenizer.model.tokenize, byte_level_words)
        return [[token.id for token in tokens] for tokens in tokenized]

    def _encode_texts(self, texts: pa.Array) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


def _may_span_boundary(token: AddedToken) -> bool:
    """Check if an added token can occur inside a plain word or depend on an adjacent segment."""
    in_text = token.content.isalpha() or not {*token.content}.isdisjoint(" ,.")
    return in_text or token.lstrip or token.rstrip or token.single_word


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(
        offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset
    )
    return (
        np.frombuffer(content or b"", dtype=np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
