"""Load a byte-level BPE tokenizer's JSON file into transducer components."""

import json
import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import Split

from nadirflow.llm.transducer import (
    Decoder,
    Encoder,
    Merges,
    WordSplitter,
    compute_lookahead,
    align_to_character_boundaries,
)

# Pre-tokenization patterns: the first drops whitespace, the second preserves every byte.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOSSLESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
# The normalizers and pre-tokenizers that a tokenizer file must declare for each pattern.
_PREPROCESSING_STEPS = {
    _WORD_PATTERN: [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {"pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
    _LOSSLESS_PATTERN: [
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    ],
}
# Text below U+0300 (combining marks) is already NFC and lowercases the same in all Unicode versions.
_NON_LATIN = re.compile("[^\x00-\u02ff]")
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer for raw text or for NFC-normalized, lowercased text."""

    merges: Merges
    splitter: WordSplitter
    normalizer: Normalizer | None
    tokens: Mapping[int, str]
    special_ids: Mapping[str, int]
    suffix: str
    decodes_bytes: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Raises ValueError for unsupported tokenizer types."""
        text = Path(path).read_text("utf-8")
        config = json.loads(text)
        model = config["model"]
        splitter = _splitter(_get_supported_pattern(config))
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = {
            token_id: token
            for token, token_id in (model["vocab"] | special_ids).items()
        }
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        merges = compile_merges(pairs, model["vocab"], suffix)
        normalizer = Tokenizer.from_str(text).normalizer
        decodes_bytes = bool(config["decoder"])
        return cls(
            merges, splitter, normalizer, tokens, special_ids, suffix, decodes_bytes
        )

    def encoder(self) -> Encoder:
        """Create a transducer for `encode`. It caches words, so reuse it across texts."""
        return Encoder(self.merges, self.splitter)

    def encode(self, chunks: Iterable[str], encoder: Encoder) -> Iterator[bytes]:
        """Yield packed token ids for a text streamed in chunks with arbitrary boundaries."""
        for segment_type, segments in groupby(self._find_special_tokens(chunks), type):
            if segment_type is bytes:
                yield from segments
            else:
                yield from (
                    encoder.feed(self._normalize(text))
                    for text in align_to_character_boundaries(segments)
                )
                yield encoder.finish()

    def decoder(self, readable: bool = False) -> Decoder:
        """Create a decoder that restores text from token bytes, mapping word-end suffixes to spaces.

        If the file declares no decoder, the `tokenizers` library just joins the tokens with spaces.
        This decoder matches that behavior unless `readable` is set.
        """
        if not (readable or self.decodes_bytes):
            return Decoder(
                {token_id: token.encode() for token_id, token in self.tokens.items()},
                b" ",
            )
        symbol_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(byte_symbols())
        }

        def decode_token(token: str) -> bytes:
            if token in self.special_ids:
                return token.encode()
            stem = token.removesuffix(self.suffix)
            return stem.translate(symbol_to_byte).encode("latin-1") + b" " * (
                stem != token
            )

        return Decoder(
            {token_id: decode_token(token) for token_id, token in self.tokens.items()},
            b"",
        )

    def _normalize(self, text: str) -> str:
        if self.normalizer is None:
            return text
        return (
            self.normalizer.normalize_str(text)
            if _NON_LATIN.search(text)
            else text.lower()
        )

    def _find_special_tokens(self, chunks: Iterable[str]) -> Iterator[str | bytes]:
        """Split on special tokens, yielding plain text as str and special tokens as packed ids."""
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        buffer = ""
        max_token_length = len(special_tokens[0]) if special_tokens else 0
        for chunk, is_last in _with_last_flag(chunks):
            text, offset = buffer + chunk, 0
            safe_end = len(text) if is_last else len(text) - max_token_length
            for match in pattern.finditer(text):
                if match.start() >= safe_end:
                    break
                yield text[offset : match.start()]
                yield self.special_ids[match[0]].to_bytes(4, sys.byteorder)
                offset = match.end()
            yield text[offset : max(offset, safe_end)]
            buffer = text[max(offset, safe_end) :]


def byte_symbols() -> list[str]:
    """Map each byte to a character: itself if printable, else the next unused one from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    printable = [chr(byte).isprintable() and byte != 0x20 for byte in range(0x100)]
    return [
        chr(byte if printable[byte] else next(unused_code_points))
        for byte in range(0x100)
    ]


def compile_merges(
    pairs: list[tuple[str, str]], vocab: Mapping[str, int], suffix: str
) -> Merges:
    """Compile BPE merges to token ids. No merge may use the output of itself or a later merge."""
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    if any(
        rank_by_token.get(token, -1) >= rank
        for rank, pair in enumerate(pairs)
        for token in pair
    ):
        raise ValueError(
            "the merge list is out of order, so no lookahead is known to suffice"
        )
    vocab_size = max(vocab.values()) + 1
    return Merges(
        vocab_size,
        {
            vocab[left] * vocab_size + vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        },
        [vocab[left + right] for left, right in pairs],
        [vocab[symbol] for symbol in byte_symbols()],
        [vocab[symbol + suffix] for symbol in byte_symbols()],
        compute_lookahead(pairs, suffix),
    )


def _with_last_flag(chunks: Iterable[str]) -> Iterator[tuple[str, bool]]:
    chunks = iter(chunks)
    previous = next(chunks, "")
    for chunk in chunks:
        yield previous, False
        previous = chunk
    yield previous, True


def _get_supported_pattern(config: dict) -> str:
    model, steps = config["model"], []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            steps += config[stage].get(steps_key, [config[stage]])
    unsupported_flags = [
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ]
    unsupported_flags.append(model["type"] != "BPE")
    unsupported_flags.append(
        config["decoder"] and config["decoder"]["type"] != "ByteLevel"
    )
    for token in config["added_tokens"]:
        unsupported_flags += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    for pattern, expected_steps in _PREPROCESSING_STEPS.items():
        step_matches = (
            expected.items() <= step.items()
            for expected, step in zip(expected_steps, steps)
        )
        if (
            len(steps) == len(expected_steps)
            and all(step_matches)
            and not any(unsupported_flags)
        ):
            return pattern
    raise ValueError(
        "only plain byte-level BPE, lossless or over lower-cased words, is supported"
    )


def _splitter(word_pattern: str) -> WordSplitter:
    """Build a word splitter whose character classes match the `tokenizers` Unicode tables."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    planes = [
        code_points[code_points >> 16 == plane].tobytes().decode("utf-32-le")
        for plane in range(17)
    ]
    char_classes = {}
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        find_runs = Split(Regex(f"{name}+"), "removed", invert=True).pre_tokenize_str
        char_classes[name] = [
            (ord(run[0]), ord(run[-1]))
            for plane in planes
            for run, _ in find_runs(plane)
        ]

    def compile_pattern(max_code_point: int) -> re.Pattern:
        pattern = word_pattern
        for name, runs in char_classes.items():
            char_ranges = "".join(
                rf"\U{low:08x}-\U{high:08x}"
                for low, high in runs
                if low <= max_code_point
            )
            pattern = pattern.replace(name, char_ranges)
        return re.compile(pattern)

    return WordSplitter(compile_pattern(sys.maxunicode), compile_pattern(0xFFFF))
