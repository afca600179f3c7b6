"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import json
from collections import Counter

import pytest

import corpus_pipeline
from cartsift.llm.frames import materialize
from tests.llm.corpus import prose, table
from tests.support import stop_here, stopped_before_commit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark):
    texts = {doc_id: " ".join(prose(doc_id, 200)) for doc_id in range(30)}
    passage = " ".join(prose(0, 200)[50:120])
    texts |= {30: None, 31: "", 32: "1 2 3", None: "w1"}
    texts |= {33: texts[1], 34: texts[2] + " more", 35: f"own words {passage}"}
    rows = [
        (n, text, None if n == 3 else "en", None if n in (0, 1, 2) else "web", None)
        for n, text in texts.items()
    ]
    docs = table(spark, [*rows, rows[4]], SCHEMA)
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        results[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert id_counts["language_id"] == Counter([*range(30), 4, 33, 34, 35, None])
    assert (
        id_counts["near_dedup"]
        == id_counts["suffix_dedup"]
        == Counter([*range(30), 35, None])
    )
    for row in results["suffix_dedup"]:
        assert row.text == (
            "own words" if row.doc_id == 35 else texts[row.doc_id]
        ) and row.n_chars == len(row.text)
    assert id_counts["mixing"][0] == 2 and {
        id_counts["mixing"][doc_id] for doc_id in range(3, 30)
    } == {1, 2}
    assert (
        Counter(piece.doc_id for piece in results["packing"] if piece.start == 0)
        == id_counts["mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    source, other_source, target = (
        str(tmp_path / name) for name in ("documents", "other", "out")
    )
    for path in (source, other_source):
        table(
            spark, [(doc_id, "words", "en", "web", 5) for doc_id in range(6)], SCHEMA
        ).write.parquet(path)
    halve_stage = "halve", lambda spark, docs, sf_dir: docs.filter("doc_id < 3")
    repeat_stage = "repeat", lambda spark, docs, sf_dir: docs.union(
        docs.filter("doc_id = 0")
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [halve_stage, ("repeat", stop_here)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumable(spark, source, target)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("halve", stop_here), repeat_stage])
    with stopped_before_commit():
        corpus_pipeline.run_resumable(spark, source, target)
    docs, report = corpus_pipeline.run_resumable(spark, source, target)
    assert sorted(row.doc_id for row in docs.collect()) == [0, 0, 1, 2] and report[
        "skipped_stages"
    ] == ["halve"]

    assert corpus_pipeline.main([source, target]) == 0
    assert [
        stage["rows"]
        for stage in json.loads(capsys.readouterr().out)["stages"].values()
    ] == [3, 4]
    assert (
        corpus_pipeline.main([other_source, target])
        == corpus_pipeline.main([source, f"{source}/out"])
        == 1
    )
