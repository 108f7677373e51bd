"""End-to-end tests for the corpus pipeline and jobs. The documents and benchmark items are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from chaindesk.llm import production
from chaindesk.llm.__main__ import JOBS, main
from tests.llm.support import (
    EDGE_CASE_IDS,
    column,
    edited,
    collect_sorted,
    junk,
    make_edge_case_documents,
    paragraphs,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support.stops import Stopped

CLEAN = range(40)
JUNK = range(40, 60)
EXACT_COPY = 60
NEAR_COPY = 61
LEAK = 62


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    random = Random(0)
    item = random_text(random, 30)
    clean = [paragraphs(random, 10) for _ in CLEAN]
    injected = [
        clean[0].replace("B", "b"),
        edited(random, clean[1], 2),
        f"{paragraphs(random, 5)} {item}.",
    ]
    texts = [*clean, *(junk(random, 5) for _ in JUNK), *injected]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN)} for doc_id in range(10, 55)
    ]
    rows = [
        {"text": text, "lang": "xx", "source": "a", "n_chars": len(text)}
        for text in texts
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=rows,
        labels=labels,
        benchmark=[item],
    )


def test_stages_drop_expected_documents_and_interrupted_run_resumes(
    spark, planted_dir, tmp_path
):
    def interrupt(*_):
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(corpus_pipeline, "near_duplicates", interrupt)
        corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "exact_duplicates", interrupt)
        packed = corpus_pipeline.run(spark, planted_dir, str(tmp_path))

    after, dropped_ids = read_rows(planted_dir, "documents"), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        before, after = after, collect_sorted(spark.read.parquet(str(tmp_path / name)))
        assert all(row in before for row in after)
        dropped_ids.append([row["doc_id"] for row in before if row not in after])
    assert dropped_ids == [list(JUNK), [0], [NEAR_COPY], [LEAK]]
    assert packed.columns == [*production.PACKED_PIECE_COLUMNS, "ids"]
    assert column(collect_sorted(packed), "doc_id") == [*CLEAN[1:], EXACT_COPY]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_classifier", EDGE_CASE_IDS[3:]),
        ("exact_dedup", [0, 1, 2, EDGE_CASE_IDS[-1]]),
        ("near_dedup", sorted(set(EDGE_CASE_IDS))),
        ("benchmark_decontamination", EDGE_CASE_IDS),
        ("sequence_packing", sorted(set(EDGE_CASE_IDS))),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, planted_dir, name, kept_ids):
    docs = make_edge_case_documents(spark)
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = collect_sorted(stage(spark, docs, planted_dir), "doc_id")
    if name == "sequence_packing":
        rows = [row for row in rows if row["piece"] == 0]
    else:
        assert list(rows[0]) == docs.columns
        assert all(row in docs.toArrow().to_pylist() for row in rows[:1] + rows[-1:])
    assert column(rows, "doc_id") == kept_ids


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_empty_results(spark, tmp_path, beside_other_cases, job):
    data_dir = write_corpus(tmp_path)
    assert beside_other_cases(lambda job: job(spark, data_dir).collect()) == []


def test_cli_writes_job_files_and_saves_result(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=[{"html": "<p>"}])
    archive_dir = tmp_path / "archive"
    result_dir = tmp_path / "rows"
    main(
        [
            "warc_round_trip",
            "--data",
            data_dir,
            "--out",
            str(archive_dir),
            "--save",
            str(result_dir),
        ]
    )
    assert len(list(archive_dir.glob("bundles/*.warc.zst"))) == 1
    assert spark.read.parquet(str(result_dir)).first().payload_bytes == 3
