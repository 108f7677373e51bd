import math
import os
import zlib
from collections import Counter
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from chaindesk.llm import bins, jobs, production, tokens
from chaindesk.llm.packing import PackingConfig, assemble_sequences, pack_pieces
from chaindesk.llm.tokens import ID_TYPE, TokenizerConfig, token_pieces
from tests.llm.support import (
    DUPLICATE_TEXT,
    VERY_LONG_TEXT,
    column,
    documents,
    collect_sorted,
    make_edge_case_documents,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support.naive import group_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(production.vocabulary().path)


def encode_with_eos(tokenizer, text, eos_id=1):
    return [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = group_rows(
        sorted(rows, key=lambda row: row["offset"]), "sequence_id"
    ).values()
    for pieces in sequences:
        *offsets, total_length = accumulate(column(pieces, "length"), initial=0)
        assert column(pieces, "offset") == offsets
        assert total_length <= capacity
    return len(sequences)


def get_bin_totals(sizes, assignments):
    return sorted(total for total in np.bincount(assignments, sizes) if total)


def test_job_packs_reference_token_ids_into_fewest_sequences(
    spark, recorded_dir, tokenizer
):
    expected = []
    for doc in sorted(
        read_rows(recorded_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode_with_eos(tokenizer, doc["text"]), "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = collect_sorted(jobs.sequence_packing(spark, recorded_dir), "doc_id", "piece")
    assert [tuple(row.values())[:5] for row in rows] == expected
    assert count_sequences(rows, 4096) == math.ceil(sum(column(rows, "length")) / 4096)


def test_per_word_encoding_matches_full_text_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    random = Random(0)
    encoder = tokens.WordEncoder(tokenizer.to_str())
    edge_cases = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0 \x00'sSt1.éΣİ字😀",
        "́",
        "e",
        "ll",
        "word",
        "<|endoftext|>",
        " ",
    ]
    latin = [*tokens.LATIN_LETTERS, *tokens.PUNCTUATION.decode(), *" " * 25, "'s", "'"]
    for alphabet in [edge_cases, latin, edge_cases * 3 + latin] * 20:
        texts = [
            "".join(random.choices(alphabet, k=random.randint(0, 30)))
            for _ in range(100)
        ]
        encoded = encoder.encode([text.encode() for text in texts])
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == [
            encode_with_eos(tokenizer, t)[:-1] for t in texts
        ]


def test_whitespace_sensitive_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, ["two  words\n"])
    (piece,) = token_pieces(
        docs, TokenizerConfig(path, end_id=50256), max_tokens=99
    ).collect()
    assert np.frombuffer(piece.ids, ID_TYPE).tolist() == encode_with_eos(
        Tokenizer.from_file(path), "two  words\n", 50256
    )
    with pytest.raises(ValueError, match="spacing"):
        token_pieces(
            docs, TokenizerConfig(path, 50256, ignores_spacing=True), max_tokens=99
        )


def test_splits_only_documents_exceeding_max_tokens(spark):
    pieces = token_pieces(
        documents(spark, ["a " * 7, "a " * 8, "a " * 15]),
        production.vocabulary(),
        max_tokens=8,
    )
    spans = sorted(pieces.drop("ids").collect())
    assert spans == [
        (0, 0, 0, 8),
        (1, 0, 0, 8),
        (1, 1, 8, 1),
        (2, 0, 0, 8),
        (2, 1, 8, 8),
    ]


@pytest.mark.parametrize(
    "packing",
    [[[6], [4]], [[5, 4], [5, 2], [4]], [[4, 4], [3, 3, 3], [3]]],
    ids=["a move", "one for one", "two for one"],
)
def test_each_swap_type_eliminates_a_bin(packing):
    sizes = [size for sizes in packing for size in sizes]
    initial_assignments = [
        bin_id for bin_id, sizes in enumerate(packing) for _ in sizes
    ]
    assert get_bin_totals(
        sizes, bins.SwapSearch(sizes, 10, initial_assignments).run()
    ) == [10] * (len(packing) - 1)


def test_swap_search_beats_best_fit_and_reaches_local_maximum_of_squared_load():
    random = Random(1)
    sizes = [random.randint(270, 480) for _ in range(300)]
    assignments = bins.pack_bins(sizes, 1000)
    assert max(get_bin_totals(sizes, assignments)) <= 1000
    assert (
        math.ceil(sum(sizes) / 1000)
        < len(set(assignments))
        < len(set(bins.best_fit_decreasing(sizes, 1000)))
    )

    contents = [
        [
            size
            for size, assigned in zip(sizes, assignments, strict=True)
            if assigned == bin_id
        ]
        for bin_id in set(assignments)
    ]
    for left, right in combinations(
        [content for content in contents if sum(content) < 1000], 2
    ):
        for n_left, n_right in ((0, 1), (1, 0), (1, 1), (1, 2), (2, 1)):
            deltas = {
                sum(b) - sum(a)
                for a in combinations(left, n_left)
                for b in combinations(right, n_right)
            }
            max_loads = (max(sum(left) + delta, sum(right) - delta) for delta in deltas)
            assert not any(
                max(sum(left), sum(right)) < load <= 1000 for load in max_loads
            )


def test_later_passes_repack_underfilled_sequences_across_pools(spark):
    pieces = spark.range(4000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(xxhash64(id), 300) AS length"
    )
    single_pass_rows = collect_sorted(
        pack_pieces(pieces, PackingConfig(1000, pool_pieces=100, max_passes=1))
    )
    rows = collect_sorted(pack_pieces(pieces, PackingConfig(1000, pool_pieces=100)))
    assert column(rows, "doc_id") == list(range(4000))
    lower_bound = math.ceil(sum(column(rows, "length")) / 1000)
    assert (
        count_sequences(rows, 1000)
        <= lower_bound + 1
        < count_sequences(single_pass_rows, 1000)
    )
    assert (
        collect_sorted(
            pack_pieces(pieces.repartition(3), PackingConfig(1000, pool_pieces=100))
        )
        == rows
    )


def test_documents_can_be_restored_from_sequence_offsets(spark, tokenizer):
    texts = [random_text(Random(seed), seed % 40) for seed in range(80)]
    packed = pack_pieces(
        token_pieces(documents(spark, texts), production.vocabulary(), 64),
        PackingConfig(max_tokens=64),
    )
    sequences = {
        row["sequence_id"]: row for row in collect_sorted(assemble_sequences(packed))
    }
    restored = [[] for _ in texts]
    for piece in collect_sorted(packed, "doc_id", "piece"):
        sequence = sequences[piece["sequence_id"]]
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )
        ids = np.frombuffer(sequence["ids"], ID_TYPE).tolist()
        restored[piece["doc_id"]] += ids[
            piece["offset"] : piece["offset"] + piece["length"]
        ]
    assert restored == [encode_with_eos(tokenizer, text) for text in texts]


def test_drops_pieces_with_nulls_and_rejects_oversized_pieces(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 5), (None, 0, 5), (2, 0, None)],
        "doc_id bigint, piece int, length bigint",
    )
    assert pack_pieces(pieces).collect() == [(1, 0, 5, 0, 0)]
    with pytest.raises(ValueError, match="longer than 4"):
        pack_pieces(pieces, PackingConfig(max_tokens=4))


def test_handles_edge_case_rows(spark, tokenizer):
    pieces = with_conflicting_columns(
        token_pieces(make_edge_case_documents(spark), production.vocabulary(), 4096)
    )
    rows = collect_sorted(pack_pieces(pieces))
    n_tokens = Counter()
    for row in rows:
        n_tokens[row["doc_id"]] += row["length"]
    n_long_tokens, n_duplicate_tokens = (
        len(encode_with_eos(tokenizer, text))
        for text in (VERY_LONG_TEXT, DUPLICATE_TEXT)
    )
    assert n_tokens == {
        -1: 1,
        0: 1,
        1: 1,
        2: n_duplicate_tokens,
        2**63 - 1: n_long_tokens,
    }
    assert count_sequences(rows, 4096) == math.ceil(n_tokens.total() / 4096)
