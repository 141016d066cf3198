"""Full-text word, line and character counts used by the quality rules and the classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from nadirflow.llm.words import Words, hash_spans, mix_hash, sum_runs, slice_texts

# Byte values included in each character count. A non-ASCII code point is counted once, by its
# UTF-8 leading byte, and treated as a letter.
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if not (0x80 <= b < 0xC0 or bytes([b]).isspace())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
_WORD_COUNTS = ("n_words", "n_distinct_words", "n_short_words", "n_repeat_words")
_LINE_COUNTS = ("n_lines", "n_dup_lines")
COUNTS = (*_WORD_COUNTS, *_LINE_COUNTS, *_CHARACTER_CLASSES)

_SHORT_WORD_BYTES = 3


def text_counts(text: Column) -> Column:
    """Return a struct with one long field per name in `COUNTS`, all 0 for null or blank text.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by repeated word trigrams. Words and lines are
    compared by 64-bit hash, and only within the same text.
    """
    return arrow_udf(count_texts, ", ".join(f"{name} long" for name in COUNTS))(text)


def count_texts(texts: pa.Array) -> pa.Array:
    """Compute `text_counts` for an Arrow batch of texts."""
    return pa.concat_arrays(
        [_count(Words(texts[chunk])) for chunk in slice_texts(texts)]
    )


def _count(words: Words) -> pa.StructArray:
    columns = [*_word_counts(words), *_line_counts(words), *_character_counts(words)]
    return pa.StructArray.from_arrays(
        [pa.array(c, pa.int64()) for c in columns], COUNTS
    )


def _word_counts(words: Words) -> list[np.ndarray]:
    text_ids = words.owners()
    hashes = mix_hash(words.hashes(), text_ids)
    trigram_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = mix_hash(mix_hash(hashes[:-2], hashes[1:-1]), hashes[2:])[
        trigram_starts
    ]
    repeat_starts = trigram_starts[
        np.concatenate(_find_duplicate_pairs(trigram_hashes))
    ]
    repeat_mask = np.zeros(len(hashes), dtype=bool)
    repeat_mask[repeat_starts] = repeat_mask[repeat_starts + 1] = repeat_mask[
        repeat_starts + 2
    ] = True
    n_duplicates = np.bincount(
        text_ids[_find_duplicate_pairs(hashes)[0]], minlength=len(words.counts)
    )
    n_short_words = sum_runs(
        words.ends - words.starts <= _SHORT_WORD_BYTES, words.first
    )
    return [
        words.counts,
        words.counts - n_duplicates,
        n_short_words,
        sum_runs(repeat_mask, words.first),
    ]


def _line_counts(words: Words) -> list[np.ndarray]:
    text_ids, starts, ends, word_counts = words.lines()
    text_ids, starts, ends = (
        text_ids[word_counts > 0],
        starts[word_counts > 0],
        ends[word_counts > 0],
    )
    duplicate_indices, _ = _find_duplicate_pairs(
        mix_hash(hash_spans(words.data, starts, ends), text_ids)
    )
    return [
        np.bincount(ids, minlength=len(words.counts))
        for ids in (text_ids, text_ids[duplicate_indices])
    ]


def _character_counts(words: Words) -> list[np.ndarray]:
    texts = np.split(words.data, words.text_starts)[1:-1]
    histograms = np.stack([np.bincount(text, minlength=256) for text in texts])
    return [
        histograms[:, list(byte_values)].sum(axis=1)
        for byte_values in _CHARACTER_CLASSES.values()
    ]


def _find_duplicate_pairs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the original indices of each pair of equal values that are adjacent after sorting."""
    order = np.argsort(values)
    sorted_values = values[order]
    pair_starts = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    return order[pair_starts], order[pair_starts + 1]
