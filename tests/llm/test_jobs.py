import pytest

import corpus_pipeline
from staycourse.llm import jobs, jobs_sql
from staycourse.operators.frames import create_literal_df
from tests.helpers import MEDIUM_DATA_DIR, SMALL_DATA_DIR, assert_same_rows, load
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    query_corpus,
    collect_row_counts,
    with_clashing_columns,
)
from tests.llm.test_near_duplicates import brute_force_groups


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.embedding_groups, jobs_sql.EMBEDDING_GROUPS),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP),
    ],
    ids=["embeddings", "near_duplicates", "benchmark"],
)
def test_job_matches_reference_sql(spark, job, statement):
    assert_same_rows(
        job(spark, MEDIUM_DATA_DIR), query_corpus(statement, MEDIUM_DATA_DIR)
    )


def test_language_model_matches_unigram_sql_and_beats_baseline_on_holdout(spark):
    scores = jobs.language_model_scores(spark, MEDIUM_DATA_DIR).toArrow()
    assert_same_rows(
        scores.drop_columns("score"),
        query_corpus(jobs_sql.UNIGRAM_SCORES, MEDIUM_DATA_DIR),
    )
    held_out = scores.to_pandas().query("held_out")
    assert (held_out["score"] - held_out["base_score"]).sum() > 0.05 * held_out[
        "n_tokens"
    ].sum()
    assert (held_out["score"] < 0).all()


def test_each_stage_filters_previous_stage_output(spark, output):
    packed = corpus_pipeline.run(spark, MEDIUM_DATA_DIR, output.root).toPandas()
    source = load("documents", MEDIUM_DATA_DIR).to_pandas().set_index("doc_id")
    non_toxic, deduped, decontaminated = (
        output.read_table(name).toPandas().set_index("doc_id").sort_index()
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    for stage_output in (non_toxic, deduped, decontaminated):
        assert stage_output.equals(source.loc[stage_output.index])

    labels = load("labels", MEDIUM_DATA_DIR).to_pandas()
    retention_rates = (
        labels["doc_id"].isin(non_toxic.index).groupby(labels["toxic"]).mean()
    )
    assert retention_rates[0] > 0.99 and retention_rates[1] < 0.5
    groups = brute_force_groups(non_toxic["text"].to_dict(), 5, 80)
    assert set(deduped.index) == {group for _, _, group, _ in groups}
    overlap = query_corpus(jobs_sql.BENCHMARK_OVERLAP, MEDIUM_DATA_DIR).to_pandas()
    assert set(decontaminated.index) == set(deduped.index) - set(
        overlap.query("contaminated")["doc_id"]
    )
    assert len(decontaminated) < len(deduped) < len(non_toxic) < len(source)
    assert set(packed["doc_id"]) == set(decontaminated.index)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 3000),
    ]
    docs_df = with_clashing_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "score", "kept", "finding"
    )
    result_df = stage(spark, docs_df, SMALL_DATA_DIR)
    if name == "packing":
        assert result_df.count() == len(rows) + 1
    else:
        assert collect_row_counts(result_df) == collect_row_counts(
            docs_df.distinct() if name == "near_duplicates" else docs_df
        )
    assert stage(spark, docs_df.limit(0), SMALL_DATA_DIR).isEmpty()
