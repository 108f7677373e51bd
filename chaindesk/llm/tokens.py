"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chaindesk.llm.tables import text_bytes
from chaindesk.llm.tasks import map_rows, batch_by_size, row_bytes
from chaindesk.operators.sizing import spread

# Token ids are stored as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ENCODE_BATCH_BYTES = 4 << 20
_CACHED_WORDS = 500_000

# ASCII and Latin-1 letters.
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = string.punctuation.encode()
_PROBE_TEXT = (
    f"It's  a test,\tof 12 Words:\n 字 (and) {LATIN_LETTERS}".encode() + PUNCTUATION
)


@dataclass(frozen=True)
class TokenizerConfig:
    """Tokenizer location and encoding options.

    Attributes:
        path: path to a ``tokenizers`` file. It is read on the driver and broadcast.
        end_id: the end-of-document token id appended to every document.
        ignores_spacing: whether the tokenizer drops whitespace and encodes runs of letters and of punctuation
            independently. If so, a task encodes each distinct word only once, which is several times faster.
    """

    path: str
    end_id: int
    ignores_spacing: bool = False


class TextEncoder:
    """Encodes whole texts."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # Encode one text at a time, since an Encoding object uses many times the memory of its ids.
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            np.array(encode([text.decode(errors="replace")])[0].ids, ID_TYPE).tobytes()
            for text in texts
        ]


class WordEncoder:
    """Encodes texts using a bounded cache of token ids per word.

    Most cache misses are Latin letters with optional trailing punctuation. Normalising and pre-tokenizing those would
    take longer than encoding them, so their letters are normalised via a lookup table and passed straight to the model.
    """

    def __init__(self, definition: str):
        self._cache: dict[bytes, bytes] = {}
        self._texts = TextEncoder(definition)
        tokenizer = self._texts.tokenizer
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = {
            ord(letter): pre_tokenize(normalise(letter))[0][0]
            for letter in LATIN_LETTERS
        }
        self._tokenize = tokenizer.model.tokenize

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self._cache) > _CACHED_WORDS:
            self._cache.clear()
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array([self._ids(word) for word in distinct_words], pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _ids(self, word: bytes) -> bytes:
        if (ids := self._cache.get(word)) is None:
            ids = self._cache[word] = self._encode_word(word)
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        letters = stem.decode(errors="replace")
        if not letters or letters.strip(LATIN_LETTERS):
            return self._texts.encode([word])[0]
        if stem != word:
            return self._ids(stem) + self._ids(word[len(stem) :])
        ids = [token.id for token in self._tokenize(letters.translate(self._spellings))]
        return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(
    docs: DataFrame, vocabulary: TokenizerConfig, max_tokens: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    ``end_id`` is appended to each document. Documents longer than ``max_tokens`` are split into pieces of that length;
    the last may be shorter. Pieces are numbered from 0, and ``start`` is the token offset within the document. Null or
    empty text yields only ``end_id``. Duplicate rows produce duplicate output. Rows with a null id are dropped.
    """
    definition = Path(vocabulary.path).read_text("utf-8")
    if vocabulary.ignores_spacing:
        text_ids, *word_ids = TextEncoder(definition).encode(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        if text_ids != b"".join(word_ids) or [text_ids] != WordEncoder(
            definition
        ).encode([_PROBE_TEXT]):
            raise ValueError(f"the tokenizer {vocabulary.path} does not ignore spacing")
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    tokenize = partial(
        _encode_and_split,
        definition=definition_bc,
        vocabulary=vocabulary,
        max_tokens=max_tokens,
    )
    return map_rows(spread(text_bytes(docs)), tokenize, _PIECES_SCHEMA)


def _encode_and_split(
    rows: Iterator[tuple],
    definition: Broadcast,
    vocabulary: TokenizerConfig,
    max_tokens: int,
) -> Iterator[tuple]:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = None
    end_token = np.array([vocabulary.end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    for batch in batch_by_size(rows, row_bytes, _ENCODE_BATCH_BYTES):
        encoder = encoder or (
            WordEncoder if vocabulary.ignores_spacing else TextEncoder
        )(definition.value)
        for (doc_id, _), encoded in zip(
            batch, encoder.encode([text for _, text in batch]), strict=True
        ):
            ids = encoded + end_token
            for piece, start in enumerate(range(0, len(ids) // id_size, max_tokens)):
                piece_ids = ids[start * id_size : (start + max_tokens) * id_size]
                yield doc_id, piece, start, len(piece_ids) // id_size, piece_ids
