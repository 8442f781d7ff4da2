import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from shelfscout.llm import language_id, queries
from shelfscout.llm.language_id import (
    NgramFeatures,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_random_text,
)

# Three synthetic languages, two of which share most of their alphabet.
ALPHABETS = {"qaa": "aeiklmn", "qab": "aeoklmr", "qac": "абвгдеж"}


def make_labelled_documents(spark, words=40):
    languages = list(ALPHABETS)
    rows = [
        (i, make_random_text(i, words, ALPHABETS[languages[i % 3]])) for i in range(31)
    ]
    return rows, documents(spark, rows).withColumn(
        "lang", lit(languages)[col("doc_id") % 3]
    )


def has_letter(text):
    return any(map(str.isalpha, text or ""))


def test_scores_are_naive_bayes_posteriors(spark, scattered):
    features = NgramFeatures()
    train_rows, train_df = make_labelled_documents(spark)

    def count_ngrams(text):
        return sum(
            np.bincount(chunk, minlength=1 << features.bits)
            for chunk in features.of(text)
        )

    smoothed_counts = np.array(
        [
            sum(count_ngrams(text) for _, text in train_rows[i::3]) + 0.1
            for i in range(3)
        ]
    )
    weights = np.log(smoothed_counts / smoothed_counts.sum(axis=1)[:, None])
    log_priors = np.log(np.array([11, 10, 10]) / 31)
    texts = [
        "a",
        "KALM",
        "где",
        *(text for _, text in make_edge_case_documents()),
        "12 ½ !",
    ]
    model = train_language_model(train_df)
    result = identify_languages(documents(spark, list(enumerate(texts))), model)
    for text, (_, lang, score) in zip(texts, sorted(result.collect()), strict=True):
        if has_letter(text):
            log_joint = weights @ count_ngrams(text) + log_priors
            log_unknown = np.log(0.01) - count_ngrams(
                text
            ).sum() * features.bits * np.log(2)
            odds = np.exp(
                np.append(log_joint, log_unknown) - max(log_joint.max(), log_unknown)
            )
            posterior = odds[:-1].max() / odds.sum()
            assert (lang, score) == (
                list(ALPHABETS)[log_joint.argmax()],
                pytest.approx(posterior, 1e-3),
            )
        else:
            assert (lang, score) == ("und", 0)


def test_rejects_ambiguous_texts(spark):
    train_rows = [("red cat", "qaa"), ("red dog", "qab")]
    model = train_language_model(
        spark.createDataFrame(train_rows, "text STRING, lang STRING")
    )
    filtered = filter_by_language_score(
        documents(spark, [(1, "cat"), (2, "red"), (3, "404")]), model
    )
    assert [row.doc_id for row in filtered.collect()] == [1]


def test_rejects_texts_in_unseen_scripts(spark):
    known_rows = [
        (i, make_random_text(100 + i, 30, alphabet))
        for i, alphabet in enumerate(ALPHABETS.values())
    ]
    unseen_rows = [
        (10, make_random_text(110, 30, "αβγδεζη")),
        (11, make_random_text(111, 3000, "アイウエオカキ")),
    ]
    model = train_language_model(make_labelled_documents(spark, words=400)[1])
    filtered = filter_by_language_score(
        documents(spark, known_rows + unseen_rows), model
    )
    assert to_multiset(filtered.select("doc_id", "text")) == to_multiset(known_rows)


def test_counts_each_ngram_of_long_text_once():
    text_length = 2 * 65_536 - 1
    ngram_count = sum(map(len, NgramFeatures().of("x" * text_length)))
    assert ngram_count == sum(text_length + 2 - n + 1 for n in (1, 2, 3, 4))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_model_without_labels_rejects_only_texts_without_letters(spark, rows):
    docs = documents(spark, rows).withColumn("lang", lit(None).cast("string"))
    model = train_language_model(docs)
    assert to_multiset(identify_languages(docs, model)) == to_multiset(
        (row[0], "und", 0.0) for row in rows
    )
    assert to_multiset(filter_by_language_score(docs, model)) == to_multiset(
        r for r in docs.collect() if has_letter(r.text)
    )


def test_hash_buckets_map_one_to_one_to_ngrams():
    text = f"Abab É{make_random_text(1, 300)}"
    padded = f" {text.lower()} "
    ngrams = [
        padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)
    ]
    (buckets,) = NgramFeatures(bits=60).of(text)
    assert (
        len(set(zip(ngrams, buckets, strict=True)))
        == len(set(ngrams))
        == len(set(buckets))
    )


def test_model_slicing_preserves_scores_and_tie_breaking(spark, monkeypatch):
    train_rows = [("red cat", "qac"), ("red cat", "qab"), ("big dog", "qaa")]
    model = train_language_model(
        spark.createDataFrame(train_rows, "text STRING, lang STRING")
    )
    docs = documents(spark, [(1, "cat"), (1, "cat"), (2, "dog"), (3, None), (4, "bed")])
    unsliced = sorted(identify_languages(docs, model).collect())
    assert [row.lang_pred for row in unsliced[:4]] == ["qab", "qab", "qaa", "und"]
    monkeypatch.setattr(language_id, "SLICE_CELLS", 1)
    sliced = sorted(identify_languages(docs, model).collect())
    assert sliced == [(*row[:2], pytest.approx(row.score)) for row in unsliced]


def test_distinguishes_1000_languages(spark):
    rows = [(i, make_random_text(i, 12)) for i in range(1000)]
    docs = documents(spark, rows).withColumn("lang", col("doc_id").cast("string"))
    result = identify_languages(docs, train_language_model(docs))
    assert to_multiset(result.select("doc_id", "lang_pred")) == to_multiset(
        (i, str(i)) for i in range(1000)
    )


def test_held_out_accuracy_without_label_leakage(spark, corpus_folder, tmp_path):
    docs = queries.read_table(spark, corpus_folder, "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_label = when(col("doc_id").isin(held_out_ids), "spoilt").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.language_id(spark, str(tmp_path)).filter("held_out").collect()
    assert {row.doc_id for row in result} == held_out_ids
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in result]) >= 0.97
