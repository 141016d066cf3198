"""Document toxicity scoring with a recurrent network trained on a labelled sample.

Spark computes word counts over the sample, and a bounded subset is collected to the driver for
training. Scoring is a single pass over all windows of all texts, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    octet_length,
    sqrt,
    struct,
    xxhash64,
)

from nadirflow.llm.recurrent import Weights, sigmoid
from nadirflow.llm.tables import select_unanimous_labels
from nadirflow.llm.toxicity_model import (
    Lexicon,
    TextWindows,
    tokenize_words,
    train,
    init_model_weights,
)
from nadirflow.llm.words import (
    mix_hash,
    rebatch_by_text_size,
    slice_texts,
    use_small_batches,
)
from nadirflow.sources.workspace import materialize

_DEDUP_SHINGLE_WORDS = 5
_COUNT_BATCH_BYTES = 4 << 20
# Minimum document frequency in the sample for a word to get its own embedding.
_EMBEDDING_DOCUMENTS = 20
# Target fractions of clean and toxic training examples.
_CLASS_SHARES = 0.7, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its lexicon, at most a few megabytes in total."""

    lexicon: Lexicon
    weights: Weights

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id, score from 0 to 1, and the word offset of its worst_window.

        The score depends only on the text, which is never truncated. Null texts and texts without
        words score 0 and have a null worst_window; ties go to the first window. Duplicate rows and
        null doc_ids are scored normally. Other columns are ignored; empty input gives empty output.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                columns = [
                    batch["doc_id"],
                    *broadcast_model.value.score_texts(batch["text"]),
                ]
                yield pa.record_batch(columns, ["doc_id", "score", "worst_window"])

        use_small_batches(documents.sparkSession)
        texts = documents.select(col("doc_id").cast("long"), "text")
        return texts.mapInArrow(
            score_batches, "doc_id long, score double, worst_window long"
        )

    def score_texts(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and the word offset of its highest-scoring window."""
        windows = TextWindows(texts, self.lexicon)
        logits = windows.logits(self.weights)
        worst = windows.worst_windows(logits)
        has_words = windows.n_windows > 0
        scores = np.zeros(len(texts))
        starts = np.zeros(len(texts), dtype=np.int64)
        scores[has_words], starts[has_words] = (
            sigmoid(logits[worst]),
            windows.first_words[worst],
        )
        return scores, pa.array(starts, mask=~has_words)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains on a bounded sample selected by doc_id hash, regardless of corpus size.

    Words are counted in at most `sample_documents` labelled documents, and the `lexicon_words` most
    predictive are kept. The network trains on at most `network_documents` of those documents,
    untruncated and totalling at most `network_bytes` of text. Only these documents and the lexicon
    are collected to the driver.
    """

    sample_documents: int = 100_000
    lexicon_words: int = 100_000
    network_documents: int = 6000
    network_bytes: int = 8 << 20
    epochs: int = 3
    steps_per_epoch: int = 80
    seed: int = 1

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train a model from (doc_id, label) rows, ignoring null or conflicting labels.

        Duplicates and near-duplicates count once. If either class is missing, training is skipped
        and every text with words gets the smoothed toxic label rate, which is 1/3 with no labels.
        """
        use_small_batches(documents.sparkSession)
        sample = self._sample(documents, labels)
        counts = {0: 0, 1: 0} | dict(sample.groupBy("label").count().collect())
        lexicon = self._lexicon(sample)
        examples = self._examples(sample)
        train_counts = np.bincount(examples["label"].to_numpy(), minlength=2)
        if not train_counts.all():
            weights = init_model_weights(lexicon, np.random.default_rng(self.seed))
            weights["output"][:] = 0
            weights["bias"][:] = math.log((counts[1] + 0.5) / (counts[0] + 1))
            return ToxicityModel(lexicon, weights)

        texts = examples["text"].combine_chunks()
        targets = examples["label"].to_numpy()
        weights = train(
            texts, targets, lexicon, self.epochs, self.steps_per_epoch, self.seed
        )
        # Correct for oversampling toxic documents, which shifts all log-odds by a constant.
        weights["bias"] += math.log(
            counts[1] / counts[0] * train_counts[0] / train_counts[1]
        )
        return ToxicityModel(lexicon, weights)

    def _sample(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        # Pre-filter with a generous hash threshold so that few rows need sorting.
        valid_labels = select_unanimous_labels(labels)
        id_hash = xxhash64("doc_id")
        fraction = (2 * self.sample_documents + 100) / max(valid_labels.count(), 1)
        candidates = valid_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        sampled_labels = candidates.orderBy(id_hash).limit(self.sample_documents)
        labelled = documents.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        first_doc = F.min(struct("doc_id", "text")).alias("first")
        deduped = labelled.groupBy(
            "label", _near_duplicate_key(col("text")).alias("key")
        ).agg(first_doc)
        sample = deduped.select(
            xxhash64("key", "label").alias("example"),
            col("key").isNotNull().alias("worded"),
            "label",
            "first.text",
            octet_length("first.text").alias("size"),
        )
        return materialize(sample, "toxicity_sample").filter("worded")

    def _lexicon(self, sample: DataFrame) -> Lexicon:
        texts = sample.select("label", "text")
        partial_counts = texts.mapInArrow(_count, "word long, toxic long, uses long")
        counts = (
            partial_counts.groupBy("word")
            .sum("toxic", "uses")
            .toDF(*partial_counts.columns)
        )
        counts = materialize(counts, "toxicity_counts")
        total_toxic, total_freq = counts.agg(F.sum("toxic"), F.sum("uses")).first()
        base_rate = (total_toxic or 0) / ((total_freq or 0) + 1)

        excess = col("toxic") - 1 - base_rate * col("uses")
        candidates = counts.filter((excess > 0) | (col("uses") >= _EMBEDDING_DOCUMENTS))
        ranked = candidates.orderBy((excess / sqrt("uses")).desc(), "word")
        words, toxic, freqs = (
            c.to_numpy() for c in ranked.limit(self.lexicon_words).toArrow()
        )
        order = np.argsort(words.view(np.uint64))
        toxic, freqs = (
            np.append(column[order], 0).astype(np.float32) for column in (toxic, freqs)
        )
        hashes = np.append(words.view(np.uint64)[order], np.uint64(2**64 - 1))
        frequent = freqs >= _EMBEDDING_DOCUMENTS
        return Lexicon(
            hashes, toxic, freqs - toxic, np.cumsum(frequent) * frequent, base_rate
        )

    def _examples(self, sample: DataFrame) -> pa.Table:
        """Collect training texts and labels within the per-class document and byte limits."""
        selected_ids = []
        for label, ratio in enumerate(_CLASS_SHARES):
            candidates = sample.filter(col("label") == label).select("example", "size")
            budget = ratio * self.network_bytes
            max_docs = math.ceil(ratio * self.network_documents)
            for example_id, size in (
                candidates.orderBy("example").limit(max_docs).collect()
            ):
                if size <= budget:
                    selected_ids.append(example_id)
                    budget -= size
        ids_table = pa.table({"example": pa.array(selected_ids, pa.int64())})
        ids_df = sample.sparkSession.createDataFrame(ids_table)
        examples = sample.join(broadcast(ids_df), "example").select(
            "example", "label", "text"
        )
        return examples.toArrow().sort_by("example")


def _near_duplicate_key(text: Column) -> Column:
    """Return a shingle MinHash that near-duplicates usually share; null for texts with no words."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        hashes, doc_idx = words.hashes(), words.owners()
        shingles = hashes.copy()
        for shift in range(1, _DEDUP_SHINGLE_WORDS):
            shifted = hashes[shift:] * (doc_idx[shift:] == doc_idx[:-shift])
            shingles = mix_hash(
                shingles, np.pad(shifted, (0, len(hashes) - len(shifted)))
            )
        keys = np.zeros(len(texts), dtype=np.int64)
        has_words = words.counts > 0
        keys[has_words] = np.minimum.reduceat(
            shingles.view(np.int64), words.first[:-1][has_words]
        )
        return pa.array(keys, mask=~has_words)

    @arrow_udf("long")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_minhash(texts[batch]) for batch in slice_texts(texts)]
        )

    return minhash_udf(text)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and total document frequency per batch."""
    for batch in rebatch_by_text_size(batches, limit=_COUNT_BATCH_BYTES):
        words = tokenize_words(batch["text"])
        hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
        pairs = np.sort(word_ids * batch.num_rows + words.owners())
        word_ids, doc_idx = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], batch.num_rows
        )
        is_toxic = batch["label"].to_numpy()[doc_idx] == 1
        toxic, freqs = (
            np.bincount(ids, minlength=len(hashes))
            for ids in (word_ids[is_toxic], word_ids)
        )
        yield pa.record_batch(
            {"word": hashes.view(np.int64), "toxic": toxic, "uses": freqs}
        )
