"""Tests for the line-level CRF against brute-force enumeration and held-out labels. The junk texts are synthetic."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pytest

from chaindesk.llm import jobs, quality
from chaindesk.llm.crf import fit_crf, forward_backward
from chaindesk.llm.quality import (
    QualityTrainingConfig,
    fit_quality_model,
    score_lines,
    non_blank_lines,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_IDS,
    column,
    documents,
    collect_sorted,
    junk,
    make_edge_case_documents,
    paragraphs,
    read_rows,
    make_table_df,
    with_conflicting_columns,
    write_corpus,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def labelled_texts(count):
    rng = Random(0)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    return [
        (paragraphs if is_good else junk)(rng, rng.randint(1, 8)) for is_good in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = labelled_texts(200)
    return fit_quality_model(
        documents(spark, texts),
        make_table_df(spark, "labels", [{"quality": y} for y in labels]),
    )


@pytest.mark.parametrize("length", [1, 2, 7])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    unary_scores = rng.normal(0, 2, length)
    couplings = rng.normal(1, 2, length - 1)
    labellings = np.array(list(product([0, 1], repeat=length)))
    same_label = labellings[:, 1:] == labellings[:, :-1]
    weights = np.exp(labellings @ unary_scores + same_label @ couplings)
    posterior = forward_backward(unary_scores, couplings)
    assert posterior.good == pytest.approx(weights @ labellings / weights.sum())
    assert posterior.alike == pytest.approx(weights @ same_label / weights.sum())
    assert posterior.log_normaliser == pytest.approx(np.log(weights.sum()))


def test_extreme_unary_scores_do_not_overflow():
    assert forward_backward(
        np.array([1e6, 1e6, -1e6]), np.full(2, 9.0)
    ).good == pytest.approx([1, 1, 0])


def test_fit_crf_recovers_parameters_from_noisy_sequence():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(20_000) < 0.1) % 2.0
    fitted = fit_crf(
        (2 * labels - 1 + rng.normal(0, 1, len(labels)))[:, None], labels, penalty=1.0
    )
    assert (*fitted.weights, fitted.bias, fitted.coupling) == pytest.approx(
        (2, 0, np.log(9)), abs=0.1
    )


def test_classifies_held_out_documents(spark, recorded_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(recorded_dir, "labels")
    }
    rows = collect_sorted(jobs.quality_classifier(spark, recorded_dir))
    assert len(rows) == len(read_rows(recorded_dir, "documents"))
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(row["doc_id"]),
            row["score"] >= 0.3,
        )
    for label in (0, 1):
        correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean(correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts, labels = labelled_texts(60)

    def run_classifier(flip):
        rows = [
            {"quality": label ^ (flip and is_held_out(doc_id))}
            for doc_id, label in enumerate(labels)
        ]
        data_dir = write_corpus(tmp_path / str(flip), documents=texts, labels=rows)
        return collect_sorted(jobs.quality_classifier(spark, data_dir))

    assert run_classifier(flip=True) == run_classifier(flip=False)


def test_lines_are_scored_individually_and_weighted_by_length(model):
    rng = Random(1)
    text = "\n\n".join([paragraphs(rng, 6), junk(rng, 6), paragraphs(rng, 6)]).encode()
    ((score, line_scores),) = score_lines([text], model)
    assert min(*line_scores[:5], *line_scores[13:]) > 0.5 > max(line_scores[7:11])
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(line) for line in non_blank_lines(text)])
    )


def test_line_score_depends_on_adjacent_lines_but_not_other_documents(model):
    rng = Random(2)
    texts = [
        f"{make_text(rng, 2)}\nOf it\n{make_text(rng, 2)}".encode()
        for make_text in (paragraphs, junk)
    ]
    (_, prose_line_scores), (score, junk_line_scores) = score_lines(texts, model)
    assert prose_line_scores[2] > 0.5 > junk_line_scores[2]
    assert score == pytest.approx(score_lines(texts[1:], model)[0][0])


def test_training_sample_respects_limits_with_duplicate_and_invalid_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "fit_crf", lambda features, good, penalty: good)
    docs_df = documents(spark, [paragraphs(Random(3), 30)] * 50)
    labels_df = make_table_df(
        spark,
        "labels",
        [
            {"doc_id": doc_id, "quality": y}
            for doc_id in range(50)
            for y in (1, 0, 7, None)
        ],
    )
    line_labels = fit_quality_model(
        docs_df.union(docs_df),
        labels_df,
        QualityTrainingConfig(max_examples=5, max_lines=4),
    )
    assert line_labels.tolist() == [0] * 20


def test_scores_edge_case_documents(spark, model):
    rng = Random(4)
    rows = collect_sorted(
        score_quality(
            make_edge_case_documents(
                spark, f"{paragraphs(rng, 1000)}\n{junk(rng, 9000)}"
            ),
            model,
        )
    )
    assert column(rows, "doc_id") == EDGE_CASE_IDS
    assert [len(row["line_scores"]) for row in rows] == [0, 0, 0, 4, 4, 10_000]
    assert column(rows, "score")[:4] == [0, 0, 0, pytest.approx(rows[4]["score"])]
    assert rows[4]["score"] > 0.9 > 0.3 > rows[5]["score"]


def test_model_without_usable_examples_returns_neutral_score(spark):
    labels = [
        {"doc_id": 0, "quality": 1},
        {"doc_id": None, "quality": 0},
        {"doc_id": 2},
    ]
    untrained_model = fit_quality_model(
        make_edge_case_documents(spark),
        with_conflicting_columns(make_table_df(spark, "labels", labels)),
    )
    assert score_lines([b"any\ntext"], untrained_model)[0][0] == 0.5
