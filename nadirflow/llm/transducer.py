"""A streaming byte-pair encoding transducer that consumes text chunks and emits ids once stable.

Later input in a word can change earlier tokens only through a chain of merges of increasing rank,
each taking its right operand from the span affected by the previous merge. The longest such chain
in the merge list bounds the required lookahead (Berglund and van der Merwe, 2023), so memory use
is constant even for arbitrarily long words.
"""

import codecs
import heapq
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")


def compute_lookahead(merges: Sequence[tuple[str, str]], suffix: str = "") -> int:
    """Return how many trailing symbols may be tokenized differently once more input arrives.

    A merge (a, b) propagates a change across a if earlier merges propagated it to the start of b,
    which they do across a token that is a prefix of b.
    """
    spans: dict[str, int] = {}
    for left, right in merges:
        prefixes = (
            right[:end] for end in range(1, len(right.removesuffix(suffix)) + 1)
        )
        prefix_span = max((spans.get(prefix, 0) for prefix in prefixes), default=0)
        spans[left] = max(spans.get(left, 0), len(left) + prefix_span)
    # The last symbol is also unstable, since it changes if the word ends there.
    return max(spans.values(), default=0) + 1


@dataclass(frozen=True)
class Merges:
    """BPE merge rules over token ids. `ranks` maps left * `size` + right to the merge rank."""

    size: int
    ranks: Mapping[int, int]
    products: Sequence[int]
    inner_ids: Sequence[int]
    final_ids: Sequence[int]
    lookahead: int

    def tokenize(self, data: bytes, ends_word: bool) -> list[int]:
        """Return the id of the token starting at each byte, or -1 where none starts."""
        ids = [self.inner_ids[byte] for byte in data]
        if ends_word:
            ids[-1] = self.final_ids[data[-1]]
        n_bytes = len(ids)
        size = self.size
        get_rank = self.ranks.get
        next_pos = list(range(1, n_bytes + 1))
        prev_pos = list(range(-1, n_bytes))
        pair_ranks = enumerate(
            get_rank(left * size + right) for left, right in zip(ids, ids[1:])
        )
        heap = sorted((rank, pos) for pos, rank in pair_ranks if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if right == n_bytes or get_rank(ids[pos] * size + ids[right]) != rank:
                continue
            ids[pos], ids[right] = self.products[rank], -1
            next_pos[pos] = right = next_pos[right]
            prev_pos[right] = pos
            if (
                right < n_bytes
                and (rank := get_rank(ids[pos] * size + ids[right])) is not None
            ):
                heapq.heappush(heap, (rank, pos))
            if (
                pos
                and (rank := get_rank(ids[prev_pos[pos]] * size + ids[pos])) is not None
            ):
                heapq.heappush(heap, (rank, prev_pos[pos]))
        return ids


class WordTransducer:
    """Encodes words incrementally, buffering at most twice the lookahead in bytes."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self.held = b""

    def feed(self, data: bytes) -> array:
        """Consume the next chunk of a word and return the ids that later input cannot change."""
        lookahead = self._merges.lookahead
        stable_ids = array("I")
        for start in range(0, len(data), lookahead):
            self.held += data[start : start + lookahead]
            if len(self.held) > 2 * lookahead:
                ids = self._merges.tokenize(self.held, ends_word=False)
                split = max(
                    pos for pos, token in enumerate(ids[:-lookahead]) if token >= 0
                )
                stable_ids.extend(token for token in ids[:split] if token >= 0)
                self.held = self.held[split:]
        return stable_ids

    def finish(self, data: bytes = b"") -> array:
        """Consume the final chunk of a word and flush its remaining ids."""
        ids = self.feed(data)
        if self.held:
            ids.extend(
                [
                    token
                    for token in self._merges.tokenize(self.held, True)
                    if token >= 0
                ]
            )
            self.held = b""
        return ids


class _WordCache(dict):
    """A bounded cache mapping short words to their packed token ids."""

    def __init__(self, merges: Merges):
        self._transducer = WordTransducer(merges)

    def __missing__(self, word: str) -> bytes:
        ids = self._transducer.finish(word.encode()).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) == _WORD_CACHE_SIZE:
                self.clear()
            self[word] = ids
        return ids


@dataclass(frozen=True)
class WordSplitter:
    """A regex pre-tokenizer. Words longer than `margin` must end in a run of one character class.

    `basic` is a much faster equivalent of `pattern` for texts within the Basic Multilingual Plane.
    """

    pattern: re.Pattern
    basic: re.Pattern
    margin: int = 3

    def words(self, text: str) -> list[str]:
        return (self.pattern if _ASTRAL.search(text) else self.basic).findall(text)


class Encoder:
    """Incrementally encodes normalized text into token ids packed as unsigned 32-bit integers."""

    def __init__(self, merges: Merges, splitter: WordSplitter):
        self._splitter = splitter
        self._memory = _WordCache(merges)
        self._long_word = WordTransducer(merges)
        # Buffered text with unresolved word boundaries, and how much of it `_long_word` consumed.
        self._tail, self._taken = "", 0

    def held(self) -> int:
        """Return the number of buffered characters and bytes."""
        return len(self._tail) + len(self._long_word.held)

    def feed(self, text: str) -> bytes:
        """Consume the next chunk of text and return the ids that later input cannot change."""
        text = self._tail + text
        margin = self._splitter.margin
        words = self._splitter.words(text)
        # A word near the end may continue in the next chunk or become part of a contraction.
        start = len(text)
        stable_end = len(text) - margin
        pending_word = ""
        while (
            words
            and (pos := text.rfind(words[-1], 0, start)) + len(words[-1]) > stable_end
        ):
            start, pending_word = pos, words.pop()
        ids, self._tail = self._encode(words), text[start:]
        if len(pending_word) > 3 * margin:
            # Keep the word's prefix, without re-encoding it, so the regex matches the same class.
            end = len(pending_word) - margin
            ids += self._long_word.feed(
                pending_word[self._taken : end].encode()
            ).tobytes()
            self._tail, self._taken = (
                pending_word[: margin + 1] + self._tail[end:],
                margin + 1,
            )
        return ids

    def finish(self, text: str = "") -> bytes:
        """Consume the final chunk, flush the remaining ids and reset for the next text."""
        text, self._tail = self._tail + text, ""
        return self._encode(self._splitter.words(text))

    def _encode(self, words: list[str]) -> bytes:
        ids = b""
        if words and self._taken:
            ids = self._long_word.finish(words.pop(0)[self._taken :].encode()).tobytes()
            self._taken = 0
        return ids + b"".join(map(self._memory.__getitem__, words))


def align_to_character_boundaries(chunks: Iterable[str]) -> Iterator[str]:
    """Rechunk text so that no character is split from a mark or jamo that may compose with it.

    Normalization reorders marks across an entire run, so only these runs are buffered in full.
    """
    buffer = ""
    for chunk in chunks:
        split = next(
            (i for i in reversed(range(len(chunk))) if _starts_character(chunk[i])),
            None,
        )
        if split is None:
            buffer += chunk
        else:
            yield buffer + chunk[:split]
            buffer = chunk[split:]
    yield buffer


def _starts_character(code_point: str) -> bool:
    category = unicodedata.category(code_point)
    return (
        category[0] != "M"
        and category != "Cn"
        and not "\u1160" <= code_point <= "\u11ff"
    )


class Decoder:
    """Incrementally decodes token ids into text.

    It tracks whether a token has been seen and buffers the bytes of an incomplete character.
    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, token_bytes: Mapping[int, bytes], separator: bytes):
        self._token_bytes = token_bytes
        self._separator = separator
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = False

    def feed(self, ids: Iterable[int]) -> str:
        """Consume more ids and return the fully decoded characters."""
        parts = list(filter(None, map(self._token_bytes.get, ids)))
        prefix = self._separator if parts and self._started else b""
        self._started = self._started or bool(parts)
        return self._characters.decode(prefix + self._separator.join(parts))

    def finish(self) -> str:
        """Flush any buffered bytes and reset for the next text."""
        self._started = False
        return self._characters.decode(b"", final=True)
