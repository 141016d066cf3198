"""Tests for line deduplication. All log lines, names and notices are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from nadirflow.llm import queries
from nadirflow.llm.line_dedup import LineDedup
from nadirflow.llm.tables import DOCUMENTS
from nadirflow.llm.template_tree import TemplateTree
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    words,
)


def make_boilerplate_documents(count: int) -> tuple[list[tuple], dict[int, str]]:
    """Return rows with unique prose between two boilerplate lines, and that prose by doc_id."""
    rng, rows, prose_by_id = random.Random(12), [], {}
    for n in range(count):
        user, host, method = ("".join(rng.choices("abcdefghij", k=7)) for _ in range(3))
        prose_by_id[n] = (
            f"Session opened {' '.join(words(rng, 9))}\n\n{generate_prose(rng)}"
        )
        log_line = f"Session opened for {user} from {host} using {method} on port {n}"
        rows.append(
            (n, f"{log_line}\n{prose_by_id[n]}\nCopyright {1990 + n} by the authors.")
        )
    return rows, prose_by_id


@pytest.mark.parametrize("leaf_lines", [5000, 30])
def test_drops_recurring_templates_and_keeps_prose_even_in_oversized_leaves(
    spark, leaf_lines
):
    rows, prose_by_id = make_boilerplate_documents(90)
    dedup = LineDedup(tree=TemplateTree(leaf_lines=leaf_lines))
    expected = [
        (0, rows[0][1], []),
        *((n, prose_by_id[n], [0, 6]) for n in range(1, 90)),
    ]
    assert collect_sorted_rows(dedup.report(make_documents_df(spark, rows))) == expected
    assert collect_sorted_rows(
        dedup.templates(make_documents_df(spark, rows, partitions=1))
    ) == [
        ("Copyright <*> by the authors.", 90),
        ("Session opened for <*> from <*> using <*> on port <*>", 90),
    ]


def test_detects_rare_templates_regardless_of_leaf_size(spark):
    rng, rows = random.Random(28), []
    for template_id in range(120):
        line, variable_positions = ["In", "the", *words(rng, 28)], rng.sample(
            range(2, 30), template_id % 10
        )
        for copy in range(3):
            variant = (
                word + "x" * copy * (i in variable_positions)
                for i, word in enumerate(line)
            )
            rows.append((3 * template_id + copy, " ".join(variant)))
    expected = [(n, [0] if n % 3 else []) for n, _ in rows]
    for leaf_lines in (5000, 50):
        report_df = LineDedup(tree=TemplateTree(leaf_lines=leaf_lines)).report(
            make_documents_df(spark, rows)
        )
        assert collect_sorted_rows(report_df, "doc_id", "dropped_lines") == expected


def test_detects_rare_templates_when_only_prefix_matches_contiguously(spark):
    # All lines share a prefix, after which each template varies in every fourth word.
    rng, rows = random.Random(30), []
    prefix = ["In", "the", *words(rng, 4)]
    for template_id in range(100):
        suffix = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(28)]
        for copy in range(3):
            variant = (
                word + "x" * copy * (i % 4 == template_id % 4)
                for i, word in enumerate(suffix)
            )
            rows.append((3 * template_id + copy, " ".join([*prefix, *variant])))
    report_df = LineDedup(tree=TemplateTree(leaf_lines=20)).report(
        make_documents_df(spark, rows)
    )
    assert collect_sorted_rows(report_df, "doc_id", "dropped_lines") == [
        (n, [0] * (n % 3 > 0)) for n, _ in rows
    ]


def test_cell_size_and_fan_out_stay_bounded_with_many_near_duplicates(
    spark, monkeypatch
):
    rng = random.Random(31)
    rows = []
    cell_assignments = []
    base_line = words(rng, 60)
    original_cells = TemplateTree._cells
    for n in range(600):
        edit_positions = rng.sample(range(2, 60), 2 + n % 4)
        line = (
            words(rng, 1)[0] if i in edit_positions else word
            for i, word in enumerate(base_line)
        )
        rows.append((n, " ".join(line)))

    def spy_on_cells(*args):
        cells_df = original_cells(*args)
        cell_assignments.extend(set(collect_sorted_rows(cells_df, "cell", "line_key")))
        return cells_df

    monkeypatch.setattr(TemplateTree, "_cells", spy_on_cells)
    report_df = LineDedup(tree=TemplateTree(leaf_lines=50)).report(
        make_documents_df(spark, rows)
    )
    assert collect_sorted_rows(report_df, "doc_id", "dropped_lines") == [
        (n, [0] * (n > 0)) for n, _ in rows
    ]
    lines_per_cell, cells_per_line = (
        Counter(column).values() for column in zip(*cell_assignments)
    )
    assert max(lines_per_cell) < 2 * 50 and 8 < max(cells_per_line) <= 16


@pytest.mark.parametrize("leaf_lines", [5000, 4])
def test_similarity_threshold_applies_at_every_line_length(spark, leaf_lines):
    rng, rows, expected = random.Random(32), [], []
    for size in (10, 20, 33, 100, 147, 1000):
        for excess in (0, 1) * 3:
            line = ["In", "the"]
            line += ["".join(rng.choices("abcdefghij", k=7)) for _ in range(size - 2)]
            variable_positions = rng.sample(range(2, size), size * 40 // 100 + excess)
            for copy in range(3):
                variant = (
                    word + "x" * copy * (i in variable_positions)
                    for i, word in enumerate(line)
                )
                expected.append((len(rows), [0] if copy and not excess else []))
                rows.append((len(rows), " ".join(variant)))
    report_df = LineDedup(tree=TemplateTree(leaf_lines=leaf_lines)).report(
        make_documents_df(spark, rows)
    )
    assert collect_sorted_rows(report_df, "doc_id", "dropped_lines") == expected


def test_dedup_of_random_near_duplicates_matches_brute_force_regardless_of_leaf_size(
    spark,
):
    rng, texts = random.Random(33), []
    # With a vocabulary this small, even a line's rarest tokens occur in more lines than fit in a cell.
    vocabulary = [letter * 3 for letter in "abcdefgh"]
    for n_copies in [60, 30] + [1, 2, 3, 4, 6] * 12:
        base_line = rng.choices(vocabulary, k=38)
        for _ in range(n_copies):
            edits = {
                i: rng.choice(vocabulary)
                for i in rng.sample(range(38), rng.randint(2, 16))
            }
            variant = (edits.get(i, word) for i, word in enumerate(base_line))
            texts += [" ".join(["In", "the", *variant])] * rng.choice([1] * 8 + [2, 4])
    rng.shuffle(texts)
    df = make_documents_df(spark, enumerate(texts))

    line_keys = dict(
        collect_sorted_rows(TemplateTree().lines(df), "identity.number", "line_key")
    )
    ranked_ids = sorted(
        line_keys, key=lambda n: (-min(texts.count(texts[n]), 3), line_keys[n])
    )
    lines = [text.split() for text in texts]
    clusters = defaultdict(set)
    for n, line in enumerate(lines):
        representative = next(
            m for m in ranked_ids if sum(a == b for a, b in zip(line, lines[m])) >= 24
        )
        clusters[representative] |= {
            n,
            *(m for m in ranked_ids if texts[m] == texts[representative]),
        }
    dropped = {
        n
        for members in clusters.values()
        if len(members) >= 3
        for n in members - {min(members)}
    }
    expected = [(n, [0] * (n in dropped)) for n in range(len(texts))]
    assert 0.5 * len(texts) < len(dropped) < 0.9 * len(texts)
    for leaf_lines in (5000, 100, 10):
        report_df = LineDedup(tree=TemplateTree(leaf_lines=leaf_lines)).report(df)
        assert collect_sorted_rows(report_df, "doc_id", "dropped_lines") == expected


@pytest.mark.parametrize("leaf_lines", [5000, 2])
def test_deduplicates_long_lines_shared_by_two_documents(spark, leaf_lines):
    rng = random.Random(34)
    short, long, edited, unshared = (
        " ".join(["In the", *words(rng, n)]) for n in (48, 49, 49, 49)
    )
    rows = [(1, f"{short}\n{long}\n{edited}"), (2, f"{long}\n{short}\n{edited}x")]
    rows += [(3, f"{unshared}\n{unshared}")] * 2
    report_df = LineDedup(tree=TemplateTree(leaf_lines=leaf_lines)).report(
        make_documents_df(spark, rows)
    )
    assert collect_sorted_rows(report_df) == [
        (*rows[0], []),
        (2, short, [0, 2]),
        (*rows[2], []),
        (*rows[3], []),
    ]


def test_drops_only_lines_repeated_across_documents(spark):
    rows = [(1, "again\nagain\nagain\nagain"), (2, "twice"), (2, "twice"), (3, "twice")]
    rows += [(n, f"{n} {n * 7} {n * n}\nOf the {'x' * n}") for n in range(4, 9)]
    duplicates = [(n, "thrice \t over\r") for n in (10, 11)] + [(None, "thrice over")]
    report_df = LineDedup(keep_first=False).report(
        make_documents_df(spark, rows + duplicates)
    )
    assert collect_sorted_rows(report_df, "doc_id", "text") == sort_rows(
        rows + [(n, "") for n, _ in duplicates]
    )


def test_clean_preserves_edge_case_rows_and_all_columns(spark):
    df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    cleaned_df = LineDedup().clean(df)
    assert cleaned_df.columns == df.columns
    assert sort_rows(map(tuple, cleaned_df.collect())) == sort_rows(
        map(tuple, df.collect())
    )


def test_query_limits_each_line_to_two_documents_and_keeps_most_unique_lines(
    spark, sample_dir
):
    before = dict(
        collect_sorted_rows(DOCUMENTS.read(spark, sample_dir), "doc_id", "text")
    )
    after = collect_sorted_rows(queries.deduplicated_lines(spark, sample_dir))
    assert [n for n, _, _ in after] == sorted(before)
    for n, text, dropped in after:
        lines = enumerate(before[n].split("\n"))
        assert text == "\n".join(
            line for line_number, line in lines if line_number not in dropped
        )
    doc_freq_before = Counter(
        line for text in before.values() for line in set(text.split("\n"))
    )
    doc_freq_after = Counter(
        line for _, text, _ in after for line in set(text.split("\n")) if line.strip()
    )
    assert max(doc_freq_before.values()) > 50 and max(doc_freq_after.values()) < 3
    unique_lines = [line for line, count in doc_freq_before.items() if count == 1]
    assert sum(line not in doc_freq_after for line in unique_lines) < 0.03 * len(
        unique_lines
    )
