"""Input features for the toxicity network: words and characters in overlapping windows.

Each word is represented by a learned embedding, the mean embedding of its character trigrams, and
an evidence score derived from its counts in labelled documents. A text's score is the maximum over
its windows, so a single abusive sentence is detectable in a text of any length.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nadirflow.llm.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    init_weights,
    sigmoid,
    init_feature_attention,
)
from nadirflow.llm.words import Words, mix_hash, sizes_to_offsets, ranges

WINDOW_WORDS = 64
STRIDE_WORDS = 48

_WORD_DIMENSIONS = 3
_CHARACTER_DIMENSIONS = 4
_HIDDEN = 8
_TRIGRAM_BITS = 14
_EVIDENCE_GAIN = 4.0
# Before training, a window is classified as toxic if any word's evidence reaches this threshold.
_INITIAL_THRESHOLD = 0.55
_INFERENCE_BATCH_WINDOWS = 1024
_TRAIN_BATCH_WINDOWS = 96
_LEAST_STEPS, _PASSES_PER_EPOCH = 12, 4
_RATE, _EMBEDDING_RATE = 0.007, 0.002
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def tokenize_words(texts: pa.Array) -> Words:
    """Lowercase texts and split them into words on whitespace and punctuation."""
    return Words(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes, with each word's toxic and clean document counts and embedding row.

    The last entry is for out-of-vocabulary words. `base_rate` is the toxic fraction of all counts.
    """

    hashes: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    embedding_rows: np.ndarray
    base_rate: float

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the lexicon index of each word hash."""
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[indices] == hashes, indices, len(self.hashes) - 1)

    def evidence(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return how far a word's smoothed toxic rate exceeds the base rate, scaled to [0, 1]."""
        smoothed_rate = (toxic - 1) / np.maximum(toxic + clean + 1, 1)
        return np.maximum(smoothed_rate - self.base_rate, 0) / (1 - self.base_rate)


class TextWindows:
    """Sliding word windows over a batch of texts. Features are built once per distinct word.

    For training, pass `labels` to subtract each text's own label from its word counts
    (leave-one-out). This avoids target leakage, so the evidence is no better than for unseen texts.
    """

    def __init__(
        self, texts: pa.Array, lexicon: Lexicon, labels: np.ndarray | None = None
    ):
        words = tokenize_words(texts)
        hashes, self._kinds = np.unique(words.hashes(), return_inverse=True)
        lexicon_idx = lexicon.find(hashes)
        self._embedding_rows = lexicon.embedding_rows[lexicon_idx]
        toxic = lexicon.toxic[lexicon_idx]
        clean = lexicon.clean[lexicon_idx]
        if labels is None:
            evidence = lexicon.evidence(toxic, clean)[self._kinds]
        else:
            targets = np.repeat(labels.astype(np.float32), words.counts)
            evidence = lexicon.evidence(
                toxic[self._kinds] - targets, clean[self._kinds] - (1 - targets)
            )
        self._evidence = (_EVIDENCE_GAIN * evidence).astype(np.float32)

        occurrence_idx = np.zeros(len(hashes), dtype=np.int64)
        occurrence_idx[self._kinds] = np.arange(len(self._kinds))
        self._lengths = words.ends[occurrence_idx] - words.starts[occurrence_idx]
        self._trigrams = _trigrams(
            words.data, ranges(words.starts[occurrence_idx], self._lengths)
        )
        self._first_trigrams = sizes_to_offsets(self._lengths)[:-1]

        max_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        self.n_windows = np.where(
            words.counts > 0, 1 - (-max_starts // STRIDE_WORDS), 0
        )
        self._owners = np.repeat(np.arange(len(texts)), self.n_windows)
        window_offsets = STRIDE_WORDS * ranges(
            np.zeros_like(max_starts), self.n_windows
        )
        self.first_words = np.minimum(window_offsets, max_starts[self._owners])
        self._starts = words.first[self._owners] + self.first_words
        self._sizes = np.minimum(words.counts, WINDOW_WORDS)[self._owners]

    def logits(self, weights: Weights) -> np.ndarray:
        """Compute the logit of every window."""
        embedded = self._embed(weights, np.arange(len(self._lengths)))[0]
        logits = [np.zeros(0)]
        for start in range(0, len(self._starts), _INFERENCE_BATCH_WINDOWS):
            positions, mask = self._places(
                slice(start, start + _INFERENCE_BATCH_WINDOWS)
            )
            inputs = self._inputs(embedded, self._kinds[positions], positions, mask)
            logits.append(ForwardPass(weights, inputs, mask, learn=False).logits)
        return np.concatenate(logits)

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the first highest-scoring window for each text that has words."""
        offsets = sizes_to_offsets(self.n_windows)[:-1][self.n_windows > 0]
        return np.lexsort((-scores, self._owners))[offsets]

    def gradients(
        self, weights: Weights, windows: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean logistic loss over the given windows."""
        positions, mask = self._places(windows)
        word_ids, inverse = np.unique(self._kinds[positions], return_inverse=True)
        embedded, trigrams = self._embed(weights, word_ids)
        forward = ForwardPass(
            weights, self._inputs(embedded, inverse, positions, mask), mask, learn=True
        )
        d_logits = (sigmoid(forward.logits) - labels) / len(labels)
        grads, d_inputs = forward.gradients(d_logits.astype(embedded.dtype))

        d_embedded = _scatter_add_rows(d_inputs[mask], inverse[mask], len(word_ids))
        d_words, d_characters = np.hsplit(d_embedded[:, :-1], [_WORD_DIMENSIONS])
        lengths = self._lengths[word_ids]
        d_trigrams = np.repeat(d_characters / lengths[:, None], lengths, axis=0)
        grads["words"] = _scatter_add_rows(
            d_words, self._embedding_rows[word_ids], len(weights["words"])
        )
        grads["trigrams"] = _scatter_add_rows(
            d_trigrams, trigrams, len(weights["trigrams"])
        )
        return grads

    def _places(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        steps = np.arange(WINDOW_WORDS)[:, None]
        mask = steps < self._sizes[windows]
        return self._starts[windows] + steps * mask, mask

    def _embed(
        self, weights: Weights, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct words' embeddings (plus a column reserved for evidence) and trigrams."""
        lengths = self._lengths[word_ids]
        trigrams = self._trigrams[ranges(self._first_trigrams[word_ids], lengths)]
        offsets = sizes_to_offsets(lengths)[:-1]
        char_vectors = np.add.reduceat(weights["trigrams"].take(trigrams, 0), offsets)
        char_vectors /= lengths[:, None]
        word_vectors = weights["words"].take(self._embedding_rows[word_ids], 0)
        return (
            np.hstack([word_vectors, char_vectors, np.zeros_like(word_vectors[:, :1])]),
            trigrams,
        )

    def _inputs(
        self,
        embedded: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        inputs = embedded.take(rows, 0)
        inputs[..., -1] = self._evidence[positions]
        inputs[~mask] = 0
        return inputs


def init_model_weights(lexicon: Lexicon, rng: np.random.Generator) -> Weights:
    """Initialize the network weights and the word and trigram embedding tables."""
    weights = init_weights(_WORD_DIMENSIONS + _CHARACTER_DIMENSIONS + 1, _HIDDEN, rng)
    shapes = {
        "words": (lexicon.embedding_rows.max() + 1, _WORD_DIMENSIONS),
        "trigrams": (1 << _TRIGRAM_BITS, _CHARACTER_DIMENSIONS),
    }
    return weights | {
        n: rng.normal(0, 0.01, s).astype(np.float32) for n, s in shapes.items()
    }


def train(
    texts: pa.Array,
    labels: np.ndarray,
    lexicon: Lexicon,
    epochs: int,
    steps: int,
    seed: int,
) -> Weights:
    """Train the network on document-level labels. Every text must contain at least one word.

    Only a text's highest-scoring window contributes to its loss. Each epoch selects those windows
    and takes up to `steps` gradient steps on them, at half the previous epoch's learning rate.
    Small datasets get fewer steps to avoid overfitting. So few steps don't converge reliably from
    random weights, so the network is initialized to attend to the word with the highest evidence.
    """
    rng = np.random.default_rng(seed)
    weights = init_model_weights(lexicon, rng)
    windows = TextWindows(texts, lexicon, labels)
    init_feature_attention(
        weights,
        feature=-1,
        limit=_EVIDENCE_GAIN * _INITIAL_THRESHOLD,
        slope=0.6,
        reach=6.0,
    )
    rates = dict.fromkeys(weights, _RATE) | dict.fromkeys(
        ["words", "trigrams"], _EMBEDDING_RATE
    )
    optimiser = Adam(weights, rates)
    steps = min(
        steps, _LEAST_STEPS + _PASSES_PER_EPOCH * len(labels) // _TRAIN_BATCH_WINDOWS
    )
    for epoch in range(epochs):
        worst = windows.worst_windows(windows.logits(weights))
        for batch in rng.integers(len(labels), size=(steps, _TRAIN_BATCH_WINDOWS)):
            grads = windows.gradients(weights, worst[batch], labels[batch])
            optimiser.step(grads, pace=0.5**epoch)
    return weights


def _trigrams(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash the byte trigram around each position to an embedding row, normalizing whitespace."""
    left, middle, right = (
        np.maximum(data[positions + shift], 0x20) for shift in (-1, 0, 1)
    )
    packed = left.astype(np.uint64) << 16 | middle.astype(np.uint64) << 8 | right
    return (mix_hash(packed) >> 64 - _TRIGRAM_BITS).astype(np.int32)


def _scatter_add_rows(
    values: np.ndarray, indices: np.ndarray, n_rows: int
) -> np.ndarray:
    sums = [np.bincount(indices, column, minlength=n_rows) for column in values.T]
    return np.column_stack(sums).astype(values.dtype)
