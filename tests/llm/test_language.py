import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_document,
    create_documents_df,
    generate_text,
    read_documents,
    with_conflicting_columns,
    write_tables,
)
from tests.support.compare import assert_same_rows
from tiffin.llm import language, queries


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model():
    labels = [*SYLLABLES] * 40
    texts = [generate_text(i, lang=lang) for i, lang in enumerate(labels)]
    return language.fit(pa.array(texts), pa.array(labels), language.TrainingConfig())


def test_predicts_language_of_held_out_documents(spark, on_every_corpus):
    def check(data_dir):
        documents = read_documents(data_dir)
        rows = queries.predicted_languages(spark, data_dir).collect()
        has_letters = [
            (row["doc_id"], any(map(str.isalpha, row["text"] or "")))
            for row in documents
        ]
        assert_same_rows(
            [(row.doc_id, row.lang_pred != "und") for row in rows], has_letters
        )
        assert all(
            0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id)
            for row in rows
        )
        labels_by_id = {
            row["doc_id"]: row["lang"]
            for row in documents
            if row["lang"] and row["n_chars"] > 100
        }
        is_correct = [
            row.lang_pred == labels_by_id[row.doc_id]
            for row in rows
            if row.held_out and row.doc_id in labels_by_id
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct)

    on_every_corpus(check)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def make_labelled_document(doc_id):
        lang = ["north", "south"][doc_id % 2]
        return make_document(
            doc_id,
            generate_text(doc_id, lang=lang),
            "leaked" if is_held_out(doc_id) else lang,
        )

    rows = queries.predicted_languages(
        spark, write_tables(tmp_path, list(map(make_labelled_document, range(60))))
    ).collect()
    assert all(row.lang_pred == ["north", "south"][row.doc_id % 2] for row in rows)


def test_mislabelled_duplicates_do_not_dominate_training_sample(spark):
    labels = ["north", "south"] * 40
    rows = [
        make_document(i, generate_text(i, lang=lang), lang)
        for i, lang in enumerate(labels)
    ]
    duplicate_text = generate_text("error page", lang="north")
    rows += [make_document(100 + i, duplicate_text, "south") for i in range(5000)]
    trained_model = language.train(
        create_documents_df(spark, rows), language.TrainingConfig(sample_docs=60)
    )

    test_texts = pa.array(
        [generate_text(f"unseen {i}", lang=lang) for i, lang in enumerate(labels)]
    )
    predictions, scores = trained_model.predict(test_texts).flatten()
    assert (
        predictions.to_pylist() == labels
        and min(scores.to_pylist()) >= language.MIN_SCORE
    )


def test_confidence_scores_are_calibrated(sample_dir):
    rows = read_documents(sample_dir)
    train_batch = pa.RecordBatch.from_pylist(rows[::2])
    test_rows = rows[1::2]
    trained_model = language.fit(
        train_batch["text"], train_batch["lang"], language.TrainingConfig()
    )
    words = [
        (word, row["lang"])
        for row in test_rows
        for word in row["text"].split()[20:60:5]
    ]
    predictions, scores = trained_model.predict(
        pa.array([word for word, _ in words])
    ).flatten()
    is_correct = np.array(predictions) == [lang for _, lang in words]
    scores = np.array(scores)

    for bin_mask in (scores < 0.6, (scores >= 0.6) & (scores < 0.9), scores >= 0.9):
        assert is_correct[bin_mask].mean() == pytest.approx(
            scores[bin_mask].mean(), abs=0.12
        )


def test_rejects_text_in_unknown_languages(spark, model):
    expected = {
        generate_text("clear", lang="east"): True,
        "Съешь же ещё этих мягких французских булок да выпей чаю " * 20: False,
        "これは学習していない言語で書かれた文章です。" * 20: False,
        "12 34 !!": False,
        None: False,
    }
    docs = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            docs.select(
                "text", language.identify_language(F.col("text"), model)["accepted"]
            ).collect()
        )
        == expected
    )


def test_prediction_does_not_truncate_long_text(model):
    text = f"{generate_text('start', 3000, 'north')} {generate_text('rest', 30_000, 'south')}"
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "south"


def test_filter_preserves_all_columns(odd_docs, model):
    filtered_df = language.drop_unidentified(odd_docs, model)
    assert filtered_df.filter("doc_id BETWEEN 100 AND 219").count() == 120
    assert_extra_columns_preserved(
        language.drop_unidentified(with_conflicting_columns(odd_docs), model),
        filtered_df,
    )


def test_reloaded_model_gives_same_predictions(spark, odd_docs, model, tmp_path):
    language.save_model(spark, model, str(tmp_path / "model"))
    models = (model, language.load_model(spark, str(tmp_path / "model")))
    assert_same_rows(
        *(
            odd_docs.select("doc_id", language.identify_language(F.col("text"), m))
            for m in models
        )
    )


def test_unlabelled_corpus_only_drops_texts_without_letters(odd_docs):
    unlabelled_df = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.train(unlabelled_df) is None
    assert (
        language.drop_unidentified(unlabelled_df, None).count() == odd_docs.count() - 6
    )
