"""Tests for every query and stage on edge-case and empty tables, and for the pipeline on synthetic data."""

import random

import pytest

import corpus_pipeline
from lateline.llm import corpus, queries
from lateline.llm.__main__ import main
from lateline.session import run_concurrently
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.faults import INJECTED_ERROR_MESSAGE, with_task_failure
from tests.support.rows import make_df

ROW_PRESERVING_QUERIES = [
    queries.secret_findings,
    queries.pseudo_likelihoods,
    queries.benchmark_leaks,
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.near_duplicate_embeddings,
    queries.near_duplicate_documents,
    queries.token_lengths,
]


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_query_preserves_row_count_on_edge_case_and_empty_input(
    spark, query, odd_corpus, empty_corpus
):
    read_table = (
        corpus.embeddings
        if query is queries.near_duplicate_embeddings
        else corpus.documents
    )
    edge_case_result, empty_result = run_concurrently(
        spark,
        *(
            lambda path=path: query(spark, path).toArrow()
            for path in (odd_corpus, empty_corpus)
        ),
    )
    assert (edge_case_result.num_rows, empty_result.num_rows) == (
        read_table(spark, odd_corpus).count(),
        0,
    )
    assert edge_case_result.schema.names == empty_result.schema.names


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_keeps_clean_edge_case_rows_and_ignores_extra_columns(
    spark, name, stage, odd_corpus, empty_corpus
):
    def run_stage(corpus_dir):
        return stage(
            spark,
            with_conflicting_columns(corpus.documents(spark, corpus_dir)),
            corpus_dir,
        ).toArrow()

    edge_case_result, empty_result = run_concurrently(
        spark, lambda: run_stage(odd_corpus), lambda: run_stage(empty_corpus)
    )
    assert empty_result.num_rows == 0
    if stage is corpus_pipeline.mix:
        assert set(edge_case_result["doc_id"].to_pylist()) == {None, 2, 3, 4, 5, 6}
    else:
        assert tuple(edge_case_result.schema.names) == corpus.DOCUMENT_COLUMNS
        assert set(collect_tuples(edge_case_result)) == set(
            collect_tuples(corpus.documents(spark, odd_corpus))
        )


def test_each_stage_removes_only_the_content_it_targets(spark, tmp_path):
    # The insults, the benchmark item and the password are synthetic.
    rng = random.Random(8)
    vocabulary = random_words(400, "common")
    benchmark_item = random_words(30, "item")
    texts = [rng.choices(vocabulary, k=100) for _ in range(120)]
    toxic_ids = set(range(10, 120, 6))
    for doc_id in toxic_ids:
        texts[doc_id] += ["you", "stupid", "idiot"]
    texts[1], texts[2], texts[11] = (
        texts[0],
        apply_random_edits(texts[0], 1, 0),
        texts[10][:100],
    )
    texts[3] += apply_random_edits(benchmark_item, 3, 0)
    texts[5] += ["pwd", "=", "'Zq8!mR2x'"]
    rows = [
        (n, " ".join(words), "aa", "web" if n % 4 else "books", 0)
        for n, words in enumerate(texts)
    ]
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": make_df(
            spark,
            "doc_id long, toxic int",
            [(n, int(n in toxic_ids)) for n in range(100)],
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", [(0, " ".join(benchmark_item))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    mixture_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    stage_outputs = {
        name: spark.read.parquet(str(tmp_path / "run" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    remaining_ids = set(range(120))
    for output_df, removed_ids in zip(
        stage_outputs.values(), [toxic_ids, {1, 2}, {3}, set(), set()]
    ):
        remaining_ids -= removed_ids
        assert set(collect_by_doc_id(output_df, "doc_id")) == remaining_ids
    [(text, n_chars)] = collect_tuples(
        stage_outputs["secret_scan"].filter("n_chars > 0").select("text", "n_chars")
    )
    assert text.endswith("pwd = '[SECRET]'") and n_chars == len(text)
    assert not any("Zq8!" in chunk for chunk in collect_by_doc_id(mixture_df, "text"))


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus, tmp_path, monkeypatch
):
    executed_stages = []

    def first_stage(spark, docs_df, corpus_dir):
        executed_stages.append("first")
        return docs_df.filter("doc_id > 3")

    def second_stage(spark, docs_df, corpus_dir):
        executed_stages.append("second")
        return (
            with_task_failure(docs_df)
            if executed_stages.count("second") == 1
            else docs_df.filter("doc_id < 6")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match=INJECTED_ERROR_MESSAGE):
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    for _ in range(2):
        assert collect_by_doc_id(
            corpus_pipeline.run(spark, odd_corpus, str(tmp_path), resume=True), "doc_id"
        ) == [4, 4, 4, 5]
    assert executed_stages == ["first", "second", "second"]


def test_cli_writes_query_result_and_refuses_to_overwrite(spark, odd_corpus, tmp_path):
    args = ["token_lengths", odd_corpus, str(tmp_path / "lengths")]
    main(args)
    assert_same_rows(
        spark.read.parquet(args[-1]), queries.token_lengths(spark, odd_corpus)
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)
