"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own features and the features and labels of adjacent lines. A document's
score is the length-weighted mean of its lines' probabilities of being good.

Labels are only available per document. For training, lines inherit their document's label and the examples are
concatenated into one chain, so the CRF learns label transitions between lines from the document boundaries.
"""

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaindesk.functions.columns import ColumnOrName
from chaindesk.llm.crf import Crf, fit_crf, forward_backward
from chaindesk.llm.tables import select_with_doc_id, text_bytes
from chaindesk.llm.tasks import map_texts
from chaindesk.operators.sizing import spread

# Minimum score for a document to be classified as good.
MIN_GOOD_SCORE = 0.3

# Character classes whose fraction of a line is used as a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next((i for i, chars in enumerate(_CHARACTER_CLASSES) if chr(code) in chars), 255)
    for code in range(256)
)
_NUM_LINE_FEATURES = len(_CHARACTER_CLASSES) + 6
_NUM_FEATURES = 3 * _NUM_LINE_FEATURES
# Smoothing terms added to the denominators, since ratios are noisy for very short lines.
_EXTRA_BYTES, _EXTRA_WORDS = 10, 2


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sampling limits and regularization for CRF training. Scoring always covers all lines of all documents.

    Attributes:
        max_examples: maximum number of labelled documents, sampled by a hash of their id.
        max_lines: maximum number of lines per example, sampled evenly across its text.
        penalty: L2 regularization strength.
    """

    max_examples: int = 3000
    max_lines: int = 64
    penalty: float = 1.0


def non_blank_lines(text: bytes) -> list[bytes]:
    """Return the non-blank lines with surrounding whitespace stripped."""
    return [line for line in map(bytes.strip, text.split(b"\n")) if line]


def line_features(lines: list[bytes], is_same_doc: np.ndarray) -> np.ndarray:
    """Return one row per line with its features and those of the previous and next lines in the same document.

    Args:
        is_same_doc: for each line after the first, whether it belongs to the same document as the previous line.
    """
    sizes = np.array([len(line) for line in lines])
    classes = np.frombuffer(b"".join(lines).translate(_BYTE_TO_CLASS), np.uint8)
    starts = np.cumsum(sizes) - sizes
    counts = (
        np.add.reduceat(classes == i, starts, dtype=np.int32)
        for i in range(len(_CHARACTER_CLASSES))
    )
    n_words, n_distinct, n_consecutive_repeats = np.array(
        [_word_counts(line) for line in lines]
    ).T
    base_features = [
        *(count / (sizes + _EXTRA_BYTES) for count in counts),
        np.log(sizes),
        np.log(sizes / n_words),
        (n_words - n_distinct) / (n_words + _EXTRA_WORDS),
        n_consecutive_repeats / (n_words + _EXTRA_WORDS),
        [line.endswith((b".", b"?", b"!", b'"')) for line in lines],
        np.append(False, is_same_doc & np.fromiter(map(eq, lines, lines[1:]), bool)),
    ]
    features = np.zeros((len(lines), 3, _NUM_LINE_FEATURES), np.float32)
    features[:, 0] = np.column_stack(base_features)
    features[1:, 1] = features[:-1, 0] * is_same_doc[:, None]
    features[:-1, 2] = features[1:, 0] * is_same_doc[:, None]
    return features.reshape(len(lines), _NUM_FEATURES)


def _word_counts(line: bytes) -> tuple[int, int, int]:
    """Count total words, distinct words and words that repeat the previous word."""
    words = line.split()
    return len(words), len(set(words)), sum(map(eq, words, words[1:]))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingConfig = QualityTrainingConfig(),
) -> Crf:
    """Fit the CRF on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Other labels, including null, are ignored, as are blank texts. Conflicting labels resolve to bad. With no training
    examples, the model assigns every line a probability of 0.5.
    """

    def extract_features(texts: list[bytes]) -> list[bytes]:
        return [
            _sample_line_features(non_blank_lines(text), settings.max_lines).tobytes()
            for text in texts
        ]

    valid_labels = select_with_doc_id(labels, "quality").filter("quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("y"))
    sampled_labels = (
        doc_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(settings.max_examples)
    )
    features = map_texts("text", extract_features, "binary").alias("lines")
    examples = (
        text_bytes(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("draw", "y", features)
    )
    # Keep one text per id so duplicate rows cannot push the sample over its size limit.
    sample = (
        examples.groupBy("draw", "y")
        .agg(F.max("lines").alias("lines"))
        .toArrow()
        .sort_by("draw")
    )

    chains = [
        np.frombuffer(chain, np.float32).reshape(-1, _NUM_FEATURES)
        for chain in sample["lines"].to_pylist()
    ]
    line_labels = np.repeat(
        sample["y"].to_numpy(), [len(chain) for chain in chains]
    ).astype(float)
    return fit_crf(
        np.concatenate([np.empty((0, _NUM_FEATURES)), *chains]),
        line_labels,
        settings.penalty,
    )


def _sample_line_features(lines: list[bytes], max_lines: int) -> np.ndarray:
    if not lines:
        return np.empty(0, np.float32)
    features = line_features(lines, np.ones(len(lines) - 1, bool))
    return features[
        np.linspace(0, len(lines) - 1, min(max_lines, len(lines))).round().astype(int)
    ]


def score_lines(texts: list[bytes], model: Crf) -> list[tuple[float, np.ndarray]]:
    """Return each text's score and the probability that each of its lines is good."""
    doc_lines = [non_blank_lines(text) for text in texts]
    lines = [line for doc in doc_lines for line in doc]
    n_lines = [len(doc) for doc in doc_lines]
    if not lines:
        return [(0.0, np.empty(0))] * len(texts)
    doc_idx = np.repeat(np.arange(len(texts)), n_lines)
    sizes = np.array([len(line) for line in lines])
    is_same_doc = doc_idx[1:] == doc_idx[:-1]
    probs = forward_backward(
        model.evidence(line_features(lines, is_same_doc)), model.coupling * is_same_doc
    ).good
    scores = np.bincount(doc_idx, probs * sizes, len(texts)) / np.maximum(
        np.bincount(doc_idx, sizes, len(texts)), 1
    )
    return list(
        zip(scores.tolist(), np.split(probs, np.cumsum(n_lines)[:-1]), strict=True)
    )


def text_quality(text: ColumnOrName, model: Crf) -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and the ``line_scores`` of its non-blank lines.

    Null, empty and blank texts have no good lines and score 0.
    """
    return map_texts(
        text,
        lambda texts: score_lines(texts, model),
        "struct<score: double, line_scores: array<double>>",
    )


def score_quality(docs: DataFrame, model: Crf) -> DataFrame:
    """Return each row's ``doc_id`` with the ``score`` and ``line_scores`` from ``text_quality``.

    Scores depend only on the text, so duplicate rows produce duplicate output rows. Rows with a null id are dropped.
    """
    scored = spread(text_bytes(docs)).select(
        "doc_id", text_quality("text", model).alias("quality")
    )
    return scored.select("doc_id", "quality.*")
