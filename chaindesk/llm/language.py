"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams in the training texts are counted per partition and then summed by Spark. The model is a single matrix with one
row per language and one column per hash bucket, so its size is independent of corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.llm.tables import text_bytes, utf8
from chaindesk.llm.tasks import map_texts, batch_by_size, iter_rows
from chaindesk.operators.sizing import spread

UNDETERMINED = "und"

_MULTIPLIER = np.uint32(0x9E3779B1)
# Long texts are hashed in chunks of this many characters.
_PIECE_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class LanguageIdConfig:
    """Feature settings and size limits for the language classifier.

    Attributes:
        max_order: maximum n-gram length in characters. All lengths from 1 to this value are counted.
        hash_bits: n-grams are hashed into ``2 ** hash_bits`` buckets.
        smoothing: additive smoothing constant applied to every count.
        max_languages: maximum number of distinct labels, or training fails. With ``hash_bits``, caps broadcast size.
    """

    max_order: int = 3
    hash_bits: int = 17
    smoothing: float = 0.1
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    settings: LanguageIdConfig
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def ngram_buckets(text: str, settings: LanguageIdConfig) -> Iterator[np.ndarray]:
    """Yield the hash bucket of each n-gram in the lowercased, space-padded text, in arrays of bounded size."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _PIECE_CHARACTERS):
        chunk = padded[start : start + _PIECE_CHARACTERS + settings.max_order - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes_by_order = [(code_points + 1) * _MULTIPLIER]
        for order in range(1, settings.max_order):
            prefix_hashes = hashes_by_order[-1][:-1]
            hashes_by_order.append(
                (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[order:])
                * _MULTIPLIER
            )
        yield np.concatenate(
            [hashes[:_PIECE_CHARACTERS] for hashes in hashes_by_order]
        ) >> (32 - settings.hash_bits)


def fit_language_model(
    examples: DataFrame, settings: LanguageIdConfig = LanguageIdConfig()
) -> LanguageModel:
    """Fit the model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated."""
    labelled = examples.select(
        F.col("lang").cast("string"), utf8("text").alias("text")
    ).filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .head(settings.max_languages + 1)
    )
    if len(doc_counts) > settings.max_languages:
        raise ValueError(
            f"there are over {settings.max_languages} languages; raise max_languages if that is right"
        )

    count_ngrams = partial(
        _count_ngrams, languages=tuple(doc_counts), settings=settings
    )
    partial_counts = spread(labelled).mapInArrow(
        count_ngrams, "language bigint, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), 1 << settings.hash_bits))
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    # N-grams unseen in training get zero weight so they do not bias the prediction toward any language.
    seen = counts.any(axis=0)
    log_probabilities = np.zeros(counts.shape, np.float32)
    smoothed = counts[:, seen] + settings.smoothing
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        settings, tuple(doc_counts), np.log(priors / priors.sum()), log_probabilities
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    languages: tuple[str, ...],
    settings: LanguageIdConfig,
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(partial(np.zeros, 1 << settings.hash_bits, np.int64))
    for language, text in iter_rows(batches):
        for buckets in ngram_buckets(text.decode(errors="replace"), settings):
            np.add.at(counts[language], buckets.astype(np.intp), 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        language_ids = np.full(len(buckets), languages.index(language))
        yield pa.record_batch(
            {"language": language_ids, "bucket": buckets, "n": bucket_counts[buckets]}
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and its posterior probability (``score``).

    Ties are broken by language sort order. Texts that are null, empty or contain no letters get ``und`` with score 0,
    as do all texts if the model has no languages. Duplicate input rows produce duplicate output rows. Rows with a null
    id are dropped.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    settings = model.settings
    languages = model.languages
    log_priors = model.log_priors

    def predict(batch: list[bytes]) -> Iterator[tuple[str, float]]:
        texts = [text.decode(errors="replace") for text in batch]
        for text, logits in zip(
            texts,
            log_priors + _log_likelihoods(texts, weights.value, settings),
            strict=True,
        ):
            if languages and any(map(str.isalpha, text)):
                yield languages[logits.argmax()], 1 / np.exp(
                    logits - logits.max()
                ).sum()
            else:
                yield UNDETERMINED, 0.0

    prediction = map_texts("text", predict, "struct<lang_pred: string, score: double>")
    return (
        spread(text_bytes(docs))
        .select("doc_id", prediction.alias("prediction"))
        .select("doc_id", "prediction.*")
    )


def _log_likelihoods(
    texts: list[str], log_probabilities: np.ndarray, settings: LanguageIdConfig
) -> np.ndarray:
    """Multiply the texts' sparse n-gram counts, stored as rows of bucket indices, by the log-probability matrix."""
    totals = np.zeros((len(texts), len(log_probabilities)))
    chunks = (
        (row, buckets)
        for row, text in enumerate(texts)
        for buckets in ngram_buckets(text, settings)
    )
    for batch in batch_by_size(chunks, lambda chunk: chunk[1].nbytes):
        rows, buckets = zip(*batch, strict=True)
        columns = np.concatenate(buckets, dtype=np.intp)
        row_starts = np.cumsum([0, *map(len, buckets[:-1])])
        for language_id, weights in enumerate(log_probabilities):
            np.add.at(
                totals[:, language_id],
                list(rows),
                np.add.reduceat(weights.take(columns), row_starts),
            )
    return totals
