import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from chaindesk.llm import jobs, language
from chaindesk.llm.language import (
    LanguageIdConfig,
    fit_language_model,
    identify_languages,
    ngram_buckets,
)
from tests.llm.support import (
    EDGE_CASE_IDS,
    column,
    documents,
    collect_sorted,
    make_edge_case_documents,
    random_text,
    read_rows,
    write_corpus,
)

EXAMPLES = [
    {"lang": "en", "text": "The weather is rather nice"},
    {"lang": "en", "text": "This is the house"},
    {"lang": "de", "text": "Das Wetter ist recht schön"},
    {"lang": "ja", "text": "今日はいい天気です"},
    {"lang": None, "text": "Das ist das Haus"},
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )


def reference_naive_bayes(text):
    doc_counts = Counter(row["lang"] for row in EXAMPLES if row["lang"])
    ngram_counts = {lang: Counter() for lang in doc_counts}
    for row in EXAMPLES[:-1]:
        ngram_counts[row["lang"]] += ngrams(row["text"])
    vocabulary = set().union(*ngram_counts.values())
    joint = {
        lang: doc_counts[lang]
        * math.prod(
            ((counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))) ** n
            for ngram, n in ngrams(text).items()
            if ngram in vocabulary
        )
        for lang, counts in ngram_counts.items()
    }
    return max(joint, key=joint.get), pytest.approx(
        max(joint.values()) / sum(joint.values()), rel=1e-4
    )


def test_identifies_language_of_held_out_documents(spark, recorded_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(recorded_dir, "documents")
    }
    rows = collect_sorted(jobs.language_id(spark, recorded_dir))
    assert [(row["doc_id"], row["held_out"]) for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.99
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        {"lang": "zz", "text": "zzz"} if is_held_out(doc_id) else EXAMPLES[0]
        for doc_id in range(40)
    ]
    assert set(
        column(
            collect_sorted(
                jobs.language_id(spark, write_corpus(tmp_path, documents=rows))
            ),
            "lang_pred",
        )
    ) == {"en"}


def test_posteriors_match_naive_bayes_without_feature_hashing(spark):
    texts = ["ist", "is", "e", "HAUS", "天気", "qq"]
    model = fit_language_model(documents(spark, EXAMPLES))
    rows = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [(row["lang_pred"], row["score"]) for row in rows] == [
        reference_naive_bayes(text) for text in texts
    ]


def test_ngram_buckets_are_independent_of_chunk_size(monkeypatch):
    def get_sorted_buckets():
        return sorted(
            np.concatenate(
                list(ngram_buckets(random_text(Random(0), 50), LanguageIdConfig()))
            )
        )

    expected = get_sorted_buckets()
    monkeypatch.setattr(language, "_PIECE_CHARACTERS", 7)
    assert get_sorted_buckets() == expected


def test_handles_edge_case_rows(spark):
    model = fit_language_model(documents(spark, [*EXAMPLES, {"lang": "de"}]))
    rows = collect_sorted(
        identify_languages(
            make_edge_case_documents(
                spark, "the house " * 30_000 + "das wetter " * 90_000
            ),
            model,
        )
    )
    assert column(rows, "doc_id") == EDGE_CASE_IDS
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3] == rows[4]
    assert rows[-1]["lang_pred"] == "de"
    assert fit_language_model(make_edge_case_documents(spark)).languages == ("xx",)


def test_ties_break_alphabetically_and_texts_without_letters_are_undetermined(spark):
    model = fit_language_model(
        documents(spark, [{"lang": lang, "text": "same 12"} for lang in ("nl", "af")])
    )
    assert sorted(
        identify_languages(documents(spark, ["same", "12 _?"]), model).collect()
    ) == [
        (0, "af", 0.5),
        (1, "und", 0),
    ]


def test_model_without_labeled_examples_predicts_undetermined(spark):
    docs = documents(spark, ["some text"])
    assert identify_languages(docs, fit_language_model(docs)).collect() == [
        (0, "und", 0)
    ]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="over 2 languages"):
        fit_language_model(
            documents(spark, EXAMPLES), LanguageIdConfig(max_languages=2)
        )
