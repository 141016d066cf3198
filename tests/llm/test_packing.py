import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nadirflow.llm import configurations, queries
from nadirflow.llm.packing import assemble_sequences, pack_documents
from nadirflow.llm.tables import DOCUMENTS, get_tokenizer_path
from nadirflow.llm.tokenizing import BatchTokenizer
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

TOKENIZER_FILE = get_tokenizer_path(queries.PACKING_TOKENIZER)


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            crc = zlib.crc32(np.array(ids[start:end], dtype="<u4"))
            pieces.append((doc_id, piece, start, end - start, crc))
    return sort_rows(pieces)


def assert_packed(packed_df, rows, capacity: int) -> None:
    pieces = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert pieces == expected_pieces(rows, capacity)
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    assert len(token_counts) <= -(-sum(token_counts.values()) // capacity) + 1


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, sample_dir):
    rows = collect_sorted_rows(DOCUMENTS.read(spark, sample_dir), "doc_id", "text")
    assert_packed(queries.packed_sequences(spark, sample_dir), rows, 2048)


def test_packs_and_assembles_edge_cases_and_skewed_lengths(spark):
    rng = random.Random(15)
    rows = edge_case_rows() + [
        (n, generate_prose(rng, n % 40) if n % 3 else "the same")
        for n in range(100, 400)
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_documents(df, TOKENIZER_FILE, sequence_length=128, with_ids=True)
    assert_packed(packed_df, rows, 128)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, length, crc in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert (
            zlib.crc32(
                np.array(sequences[sequence_id][offset : offset + length], dtype="<u4")
            )
            == crc
        )
    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1], partitions=1), TOKENIZER_FILE, 128
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(
        packed_df.drop("ids")
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.WORD_TOKENIZER])
def test_splitting_texts_into_segments_preserves_token_ids(name):
    rng = random.Random(16)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    fragments = [
        *"   \n\t.,'s1é×я中😀\u00a0\u2003\u3000\x85\x1c<",
        "re",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts[3:], add_special_tokens=False
    )
    actual = BatchTokenizer(tokenizer_json).encode(pa.array(texts)[3:])
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=70))
def test_plan_assigns_every_piece_once_within_capacity(counts):
    assigned = Counter()
    for configuration, count in configurations.plan_packing(
        np.array([0, *counts])
    ).items():
        assert count > 0 and 0 < sum(
            length * n_pieces for length, n_pieces in configuration
        ) <= len(counts)
        assigned.update(
            {length: n_pieces * count for length, n_pieces in configuration}
        )
    assert assigned == Counter(dict(enumerate(counts, 1)))


def test_planner_beats_best_fit_decreasing_on_adversarial_input():
    histogram = np.zeros(2049, dtype=int)
    histogram[[1030, 530, 520, 490]] = 600, 600, 600, 1200
    assert configurations.best_fit_decreasing(histogram, Counter()).total() == 1100
    assert configurations.plan_packing(histogram).total() == 900


def test_knapsack_table_matches_reference_recurrence():
    rng = np.random.default_rng(17)
    prices = np.where(
        rng.random(150) < 0.2, np.arange(150) * rng.uniform(0.8, 1.2, 150), -np.inf
    )
    best = [0.0]
    for capacity in range(1, 150):
        best.append(
            max(
                best[-1],
                *(prices[n] + best[capacity - n] for n in range(1, capacity + 1))
            )
        )
    assert configurations.knapsack_table(prices) == pytest.approx(best)
