"""Tests for toxicity scoring. The toxic words are synthetic and have no meaning."""

import random

import numpy as np
import pyarrow as pa
import pytest

from nadirflow.llm import queries
from nadirflow.llm.recurrent import ForwardPass, init_weights, init_feature_attention
from nadirflow.llm.tables import LABELS
from nadirflow.llm.toxicity import ToxicityTrainer
from nadirflow.llm.toxicity_model import (
    WINDOW_WORDS,
    Lexicon,
    TextWindows,
    tokenize_words,
    init_model_weights,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    edge_case_rows,
    with_conflicting_columns,
    words,
)

TOXIC_WORDS = ["grobx", "snarfy", "wuzzock", "Blägg"]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(23), []
    for doc_id in range(100, 900):
        tokens = words(rng, rng.randint(20, 250))
        for _ in range(rng.randint(1, 4) * (doc_id % 4 == 0)):
            tokens[rng.randrange(len(tokens))] = rng.choice(TOXIC_WORDS)
        rows.append((doc_id, " ".join(tokens)))
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (1, 1),
        (9, 0),
        (9, 0),
        (4, None),
        (None, 1),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows + edge_case_rows())
    )
    return ToxicityTrainer().fit(documents_df, make_labels_df(spark, labels))


def test_detects_toxic_words_at_any_position_in_long_text(spark, model):
    clean_words = words(random.Random(24), 20_000)
    offsets = (0, 63, 9000, 20_000)
    rows = [
        (i, " ".join([*clean_words[:i], "SNARFY, grobx!!", *clean_words[i:]]))
        for i in offsets
    ]
    clean_row, *toxic_rows = collect_sorted_rows(
        model.score(make_documents_df(spark, [(-1, " ".join(clean_words)), *rows]))
    )
    assert clean_row[1] < 0.5
    assert all(
        score >= 0.5 and -1 <= offset - start < WINDOW_WORDS
        for offset, score, start in toxic_rows
    )


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scored_rows = collect_sorted_rows(
        model.score(
            with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
        )
    )
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= score < 0.5 for _, score, _ in scored_rows
    )
    assert {(1, 0, None), (2, 0, None), (3, 0, None), (None, 0, None)} < set(
        scored_rows
    )


def test_scores_are_independent_of_batching(model):
    rng = random.Random(25)
    texts = pa.array([" ".join(words(rng, size)) for size in (1, 64, 65, 700, 3)])
    unbatched_scores = [
        model.score_texts(texts[i : i + 1])[0][0] for i in range(len(texts))
    ]
    assert model.score_texts(texts)[0] == pytest.approx(unbatched_scores, rel=1e-4)


def test_query_precision_and_recall_on_held_out_data(spark, sample_dir):
    held_out_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    outcomes = collect_sorted_rows(
        held_out_df.join(LABELS.read(spark, sample_dir), "doc_id"), "toxic", "predicted"
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives > false_negatives and true_positives > 3 * false_positives


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_model_generalizes_from_100_labels_across_seeds(spark, seed):
    rng, rows = random.Random(32), []
    for doc_id in range(300):
        tokens = words(rng, rng.randint(40, 200))
        for _ in range(3 * (doc_id % 8 == 0)):
            tokens[rng.randrange(len(tokens))] = rng.choice(TOXIC_WORDS)
        rows.append((doc_id, " ".join(tokens)))
    labels_df = make_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(100)])
    model = ToxicityTrainer(seed=seed).fit(make_documents_df(spark, rows), labels_df)
    scores = model.score_texts(pa.array([text for _, text in rows[100:]]))[0]
    is_toxic = np.arange(100, 300) % 8 == 0
    assert (scores[is_toxic] >= 0.5).mean() > 0.9 and (
        scores[~is_toxic] >= 0.5
    ).mean() < 0.03


def test_feature_attention_logits_increase_with_max_feature_value():
    weights = init_weights(3, 8, np.random.default_rng(33))
    init_feature_attention(weights, feature=-1, limit=2.0, slope=0.6, reach=6.0)
    inputs = np.zeros((WINDOW_WORDS, 4, 3), dtype=np.float32)
    inputs[[0, 20, 40, -1], range(4), -1] = 0, 1, 3, 4
    logits = ForwardPass(
        weights, inputs, np.ones(inputs.shape[:2], dtype=bool), learn=False
    ).logits
    assert logits[0] < logits[1] < 0 < logits[2] < logits[3]


@pytest.mark.parametrize(
    ("known", "score"), [([], 1 / 3), ([(1, 0)], 0.2), ([(1, 1)], 0.6)]
)
def test_too_few_labels_give_a_constant_score(spark, known, score):
    documents_df = make_documents_df(spark, [(1, "some words"), (2, "others")])
    scored_df = (
        ToxicityTrainer()
        .fit(documents_df, make_labels_df(spark, known))
        .score(documents_df)
    )
    assert [
        value for value, in collect_sorted_rows(scored_df, "score")
    ] == pytest.approx([score, score])


def test_training_respects_size_limits(spark):
    rng = random.Random(29)
    documents_df = make_documents_df(
        spark, [(n, " ".join(words(rng, 30))) for n in range(600)]
    )
    trainer = ToxicityTrainer(sample_documents=80, lexicon_words=5, network_bytes=4000)
    sample_df = trainer._sample(
        documents_df, make_labels_df(spark, [(n, n % 2) for n in range(600)])
    )
    assert sample_df.count() == 80 and len(trainer._lexicon(sample_df).hashes) == 5 + 1
    assert (
        3000
        < sum(len(text.as_buffer()) for text in trainer._examples(sample_df)["text"])
        <= 4000
    )


def test_gradients_match_finite_differences():
    texts = pa.array(["aa bb aa cc dd", "cc ee", "bb " * 64])
    targets = np.array([1, 0, 1])
    word_hashes = np.append(
        np.sort(tokenize_words(pa.array(["aa bb"])).hashes()), np.uint64(2**64 - 1)
    )
    lexicon = Lexicon(
        word_hashes,
        np.array([9.0, 3, 0]),
        np.array([1.0, 5, 0]),
        np.array([1, 2, 0]),
        0.1,
    )
    rng = np.random.default_rng(26)
    windows = TextWindows(texts, lexicon)
    weights = {
        n: rng.normal(0, 0.4, w.shape)
        for n, w in init_model_weights(lexicon, rng).items()
    }

    def compute_loss(weight_overrides):
        logits = windows.logits(weights | weight_overrides)
        return (np.logaddexp(0, logits) - targets * logits).mean()

    gradients = windows.gradients(weights, np.arange(3), targets)
    assert gradients.keys() == weights.keys()
    for name, value in weights.items():
        step = rng.normal(0, 1e-6, value.shape)
        loss_delta = (
            compute_loss({name: value + step}) - compute_loss({name: value - step})
        ) / 2
        assert (gradients[name] * step).sum() == pytest.approx(loss_delta, rel=1e-5)
