"""Test language identification on held-out documents and synthetic languages."""

import random

from pyspark.sql import functions as F

from lateline.llm import corpus, queries
from lateline.llm.language_id import LanguageModel, fit_languages, identify_languages
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

VOCABULARIES = {
    "aa": random_words(150, "aa"),
    "bb": random_words(150, "bb", "äöüßжщяю"),
}


def make_sentence(lang, length, seed=0):
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=length))


def test_held_out_accuracy_is_high_and_not_reduced_by_rejection(spark, sample_dir):
    predictions = queries.predicted_languages(spark, sample_dir).join(
        corpus.documents(spark, sample_dir), "doc_id"
    )
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    is_accepted = F.col("lang_accepted") != "und"
    metrics = (
        F.avg(is_correct),
        F.avg(F.when(is_accepted, is_correct)),
        F.avg(is_accepted.cast("int")),
    )
    accuracy, accepted_accuracy, acceptance_rate = (
        predictions.filter("held_out").agg(*metrics).first()
    )
    assert 0.97 < accuracy <= accepted_accuracy and acceptance_rate > 0.9


def test_handles_edge_case_rows_ties_and_long_mixed_language_text(spark):
    training_rows = [
        (n, make_sentence(lang, 60, n), lang)
        for n in range(30)
        for lang in VOCABULARIES
    ]
    training_rows += [
        (None, None, "cc"),
        (1, "123", "dd"),
        (2, make_sentence("aa", 9), None),
        *training_rows[:1] * 50,
    ]
    model = fit_languages(
        with_conflicting_columns(make_documents_df(spark, training_rows))
    )
    assert set(model.dictionaries) == {"aa", "bb"}

    long_text = f"{make_sentence('aa', 2000)} {make_sentence('bb', 40_000)}"
    texts = [
        None,
        "",
        "12 !?",
        "日本語",
        make_sentence("aa", 20, 99).upper(),
        long_text,
        long_text,
    ]
    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, texts)), model
    )
    assert collect_by_doc_id(predictions, "lang_pred") == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
        "bb",
    ]
    assert collect_by_doc_id(predictions, "lang_accepted") == [
        "und",
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "bb",
    ]
    scores = collect_by_doc_id(predictions, "score")
    assert scores[:4] == [0] * 4 and all(0.9 < score <= 1 for score in scores[4:])


def test_repeated_words_do_not_change_prediction(spark):
    model = LanguageModel(
        {lang: make_sentence(lang, 2000).encode() for lang in VOCABULARIES}
    )
    sentence = make_sentence("bb", 12, 5)
    predictions = identify_languages(
        make_documents_df(
            spark, [sentence, "".join(f"{word} " * 30 for word in sentence.split())]
        ),
        model,
    )
    assert (
        collect_by_doc_id(predictions, "lang_accepted") == ["bb", "bb"]
        and len(set(collect_by_doc_id(predictions, "margin"))) == 1
    )


def test_handles_single_language_and_empty_models(spark):
    docs = make_documents_df(spark, ["some words"])
    assert collect_by_doc_id(
        identify_languages(docs, LanguageModel({"aa": b"a"})), "lang_pred"
    ) == ["aa"]
    assert collect_by_doc_id(
        identify_languages(docs, fit_languages(docs)), "lang_pred"
    ) == ["und"]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [(n, f"word{n}", "aa") for n in range(200)])
    models = [
        fit_languages(docs.repartition(num_partitions), sample_size=7)
        for num_partitions in (1, 5)
    ]
    assert models[0] == models[1] and len(models[0].dictionaries["aa"].split()) == 7
