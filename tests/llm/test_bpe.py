import hashlib
import random
import sys

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer, normalizers

from nadirflow.llm import queries
from nadirflow.llm.bpe import BytePairCodec, unpack_ids
from nadirflow.llm.tables import DOCUMENTS, get_tokenizer_path
from nadirflow.llm.transducer import WordTransducer, compute_lookahead
from nadirflow.llm.vocabulary import Vocabulary, byte_symbols, compile_merges
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    with_conflicting_columns,
)

TOKENIZER_FILE = get_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    """Return a function mapping text to (token IDs, decoded text) using the tokenizers library."""
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


def encode_in_chunks(vocabulary, text: str, chunk_size: int) -> list[int]:
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return np.frombuffer(
        b"".join(vocabulary.encode(chunks, vocabulary.encoder())), "u4"
    ).tolist()


def test_round_trip_query_matches_reference_tokenizer(spark, small_dir, library):
    expected = []
    for doc_id, text in collect_sorted_rows(
        DOCUMENTS.read(spark, small_dir), "doc_id", "text"
    ):
        ids, decoded = library(text)
        digests = (
            hashlib.sha256(b).hexdigest()
            for b in (np.array(ids, "<u4"), decoded.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.token_round_trip(spark, small_dir)) == expected


def test_encode_and_decode_each_match_reference_on_edge_cases(spark, library):
    codec = BytePairCodec(spark, TOKENIZER_FILE)
    encoded_df = codec.encode(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    )
    ids_df = encoded_df.select("doc_id", unpack_ids(col("ids")).alias("ids"))
    assert collect_sorted_rows(ids_df) == sort_rows(
        (n, library(text)[0]) for n, text in edge_case_rows()
    )
    assert collect_sorted_rows(codec.decode(encoded_df)) == sort_rows(
        (n, library(t)[1]) for n, t in edge_case_rows()
    )


def test_encoding_is_independent_of_chunk_boundaries(vocabulary, library):
    rng = random.Random(20)
    fragments = [*"'slre \n!1Σİé😀中<\x1c\u00a0\u0301\u0323\u0338\u1100\u1161\u11a8"]
    fragments += ["ll", "<|", "'" * 11, "<|endoftext|>", "<|startoftext|>", "th" * 7]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert (
            encode_in_chunks(vocabulary, text, rng.choice([1, 2, 3, 11, 1000]))
            == library(text)[0]
        )


def test_splitting_and_normalization_match_reference_across_unicode_planes(
    vocabulary, library
):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 37),
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    assert encode_in_chunks(vocabulary, text, 997) == library(text)[0]


def test_long_word_is_encoded_incrementally_in_constant_memory(vocabulary, library):
    word = "".join(
        random.Random(21).choices(["th", "e", "ing", "a", "tion", "é"], k=30_000)
    )
    encoder, ids = vocabulary.encoder(), b""
    for start in range(0, len(word), 100):
        ids += encoder.feed(word[start : start + 100])
        assert encoder.held() <= 2 * vocabulary.merges.lookahead + 16
    assert np.frombuffer(ids + encoder.finish(), "u4").tolist() == library(word)[0]


def test_lookahead_covers_reversed_merge_chain():
    letters = "abcdefghij"
    chain = list(zip(letters, letters[1:]))
    assert compute_lookahead(chain) == 2 and compute_lookahead(chain[::-1]) == 10


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(22)
    for _ in range(300):
        tokens, pairs = [*"abc"], []
        for left, right in ((rng.choice(tokens), rng.choice(tokens)) for _ in range(7)):
            if left + right not in tokens:
                tokens.append(left + right)
                pairs.append((left, right))
        ids = {
            token: token_id
            for token_id, token in enumerate([*byte_symbols(), *tokens[3:]])
        }
        word = "".join(rng.choices(tokens, k=60))
        expected = "".join(f"<{symbol}>" for symbol in word)
        for left, right in pairs:
            expected = expected.replace(f"<{left}><{right}>", f"<{left}{right}>")
        transducer = WordTransducer(compile_merges(pairs, ids, ""))
        actual = [
            token for symbol in word for token in transducer.feed(symbol.encode())
        ]
        assert [*actual, *transducer.finish()] == [
            ids[t] for t in expected[1:-1].split("><")
        ]


def test_decoder_buffers_incomplete_utf8_sequences(vocabulary):
    decoder = vocabulary.decoder(readable=True)
    ids = encode_in_chunks(vocabulary, "Ein 𓂀 Zeichen", 99)
    parts = [decoder.feed([token]) for token in ids]
    assert "" in parts and "".join(parts) + decoder.finish() == "ein 𓂀 zeichen "
    assert decoder.feed([*ids[:2], 10**6]) + decoder.finish() == "ein \ufffd"


def test_lossless_tokenizer_matches_reference_and_round_trips():
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    rng = random.Random(30)
    lossless_vocab = Vocabulary.load(path)
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *"'slre  \n\t!1Σé😀中\x1c\u00a0\u0301",
        " " * 12,
        "\n" * 9,
        "7" * 11,
        "<|endoftext|>",
    ]
    decoder = lossless_vocab.decoder()
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        ids = encode_in_chunks(lossless_vocab, text, rng.choice([1, 2, 3, 11, 1000]))
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert (
            "".join(decoder.feed([token]) for token in ids) + decoder.finish() == text
        )
        rng.shuffle(ids)
        shuffled_text = (
            "".join(decoder.feed([token]) for token in ids) + decoder.finish()
        )
        assert shuffled_text == tokenizer.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer(tmp_path):
    unsupported = Tokenizer.from_file(TOKENIZER_FILE)
    unsupported.normalizer = normalizers.NFKC()
    unsupported.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.load(str(tmp_path / "other.json"))
