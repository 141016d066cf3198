import random
from functools import partial

import pytest

import corpus_pipeline
from nadirflow.llm import queries
from nadirflow.llm.simhash import find_near_duplicates
from nadirflow.llm.tables import DOCUMENTS, LABELS, PAGES
from nadirflow.sources.workspace import materialize
from tests.builders import append_file
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in (DOCUMENTS, LABELS, PAGES):
        append_file(corpus_dir, table, [])
    return str(corpus_dir)


def test_every_stage_takes_effect_and_run_applies_all_stages(spark, sample_dir):
    results = [DOCUMENTS.read(spark, sample_dir)]
    for name, stage in STAGES.items():
        results.append(materialize(stage(spark, results[-1], sample_dir), name))
    (
        raw_df,
        rule_filtered_df,
        classified_df,
        line_deduped_df,
        doc_deduped_df,
        packed_df,
    ) = results
    assert all(df.dtypes == raw_df.dtypes for df in results[:-1])
    assert (
        raw_df.count()
        > rule_filtered_df.count()
        >= classified_df.count()
        == line_deduped_df.count()
        > doc_deduped_df.count()
    )

    quality_df = classified_df.join(
        LABELS.read(spark, sample_dir), "doc_id"
    ).selectExpr("avg(quality)")
    assert (
        quality_df.first()[0] > 0.99
        and classified_df.count() > 0.98 * rule_filtered_df.count()
    )
    chars_before, chars_after = (
        df.selectExpr("sum(n_chars)").first()[0]
        for df in (classified_df, line_deduped_df)
    )
    assert (
        0.9 * chars_before < chars_after < chars_before
        and line_deduped_df.filter("n_chars != length(text)").isEmpty()
    )
    component_ids_df = (
        find_near_duplicates(line_deduped_df).select("component_id").distinct()
    )
    assert collect_sorted_rows(doc_deduped_df, "doc_id") == collect_sorted_rows(
        component_ids_df
    )
    assert collect_sorted_rows(component_ids_df) == collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, sample_dir)
    ) == collect_sorted_rows(packed_df)


def test_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    stage_calls = []
    conditions = {"even": "doc_id % 2 = 0", "thirds": "isnull(raise_error('lost'))"}

    def run_filter_stage(name, spark, docs, sf_dir):
        stage_calls.append(name)
        return docs.filter(conditions[name])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(n, partial(run_filter_stage, n)) for n in conditions],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    (tmp_path / "thirds" / "attempt_0").mkdir(parents=True)
    conditions["thirds"] = "doc_id % 3 = 0"
    expected = collect_sorted_rows(
        DOCUMENTS.read(spark, small_dir).filter("doc_id % 6 = 0")
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(corpus_pipeline.run(spark, small_dir, str(tmp_path)))
            == expected
        )
    assert expected and stage_calls == ["even", "thirds", "thirds"]


@pytest.mark.parametrize("name", STAGES)
def test_every_stage_handles_edge_cases_and_extra_columns(spark, small_dir, name):
    rng = random.Random(27)
    rows = edge_case_rows() + [
        (n, generate_prose(rng), "en", "web") for n in range(100, 130)
    ]
    result_df = STAGES[name](
        spark, with_conflicting_columns(make_documents_df(spark, rows)), small_dir
    )
    assert {doc_id for doc_id, in collect_sorted_rows(result_df, "doc_id")} <= {
        row[0] for row in rows
    }
    assert name == "best_fit_packing" or result_df.columns == DOCUMENTS.schema.names


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.deduplicated_lines,
        queries.packed_sequences,
        queries.quality_scores,
        queries.quality_verdicts,
        queries.simhash_components,
        queries.token_round_trip,
        queries.toxicity_scores,
        queries.url_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
