"""Tests for multi-step jobs: their outputs, reruns and recovery after interruption."""

import csv
from pathlib import Path

import pytest

from lauda import cli
from lauda.plans import end_to_end, preprocessing
from lauda.queries import catalog, cleaning, files, inspection, stages, training
from lauda.sources.corpus import Corpus
from lauda.sources.csv_delivery import CsvFolder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_job_sql,
    write_corpus,
)

TRAIN_CSV = 'Id,Body,Category\n1,"voto, ""de"" agravo",3\n1,,3\n2,fora,9\n'
EXPECTED_EXPORTS = [
    ("train_basico", 2, 1, 1, 3, 3),
    ("train_completo", 2, 1, 1, 2, 2),
    ("test_basico", 0, 0, 0, 0, 0),
    ("test_completo", 0, 0, 0, 0, 0),
]


def assert_reports_match_their_jobs(store, data_dir, expected_count):
    reports = [name for name in store.files.names(store.root) if name in catalog()]
    assert len(reports) == expected_count
    for name in reports:
        assert_matches_sql(store.read(name), get_job_sql(catalog()[name]), data_dir)


def stop(*_):
    raise InterruptedError


def test_failed_write_preserves_previous_table_version(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(InterruptedError), store.new_version("numbers") as path:
        spark.range(1).write.parquet(path)
        stop()
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(2))
    assert store.read("numbers").count() == 2
    with pytest.raises(FileNotFoundError):
        store.read("letters")


def test_rejects_table_with_schema_mismatch(spark, tmp_path):
    spark.sql("SELECT 'x' AS id").write.parquet(str(tmp_path / "test_pages.parquet"))
    with pytest.raises(
        ValueError, match="id must be bigint but is string; body .* missing"
    ):
        Corpus(spark, str(tmp_path)).table("test_pages")


def test_large_stop_word_list_is_not_truncated(spark, tmp_path):
    stop_words = [(f"w{i}", "general") for i in range(60_000)] * 2
    pages = [(1, "w0 voto w59999 w60000 voto", 3), (2, None, 3), (3, "w7", 3)]
    corpus = write_corpus(tmp_path, train_pages=pages, stop_words=stop_words)
    cleaned_df = cleaning.clean_full(spark, corpus).select("id", "body_completa")
    assert_same_rows(cleaned_df, [(1, "voto w60000 voto"), (2, ""), (3, "")])
    assert_same_rows(catalog()["term_frequencies"](spark, corpus), [("voto", 2)])


def test_profile_writes_every_report(spark, odd_corpus, store):
    inspection.profile_corpus(spark, odd_corpus, store.root)
    assert_reports_match_their_jobs(store, odd_corpus, 16)
    assert_matches_sql(store.read("train_head"), inspection.HEAD_ROWS_SQL, odd_corpus)
    assert sorted(row.id for row in store.read("test_head").collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_profile_handles_empty_corpus(spark, tmp_path):
    summary_df = inspection.profile_corpus(spark, write_corpus(tmp_path))
    assert_same_rows(summary_df, [(0, 0, 6, 0, 0, *[None] * 8)])


@pytest.mark.parametrize(
    "name",
    [
        "export_refined_corpus",
        "load_corpus_files",
        "profile_by_label",
        "stream_upsert_stages",
        "word2vec_embeddings",
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, name):
    assert catalog()[name](spark, write_corpus(tmp_path)).count() == 0


def test_stage_comparison_writes_every_report(spark, odd_corpus, store):
    stages.compare_cleaning_stages(spark, odd_corpus, store.root)
    assert_reports_match_their_jobs(store, odd_corpus, 4)


def test_preprocessing_writes_report_per_cleaning_stage(spark, tmp_path, store):
    corpus = write_corpus(
        tmp_path, test_pages=[(1, "voto de fls. 7"), (2, None), (3, "o réu")]
    )
    cleaning.preprocess_corpus(spark, corpus, store.root)
    assert_same_rows(store.read("body_basica_report"), [("basica", 3, 3, 1, 55.6)])
    assert_same_rows(store.read("body_completa_report"), [("completa", 3, 3, 1, 77.8)])


def test_training_set_drop_report_accounts_for_every_row(spark, tmp_path, store):
    body = "voto " * 10
    pages = [
        (1, body, -1),
        (2, body, 0),
        (3, body, 1),
        (4, "x", 1),
        (5, None, 1),
        (6, body, None),
    ]
    corpus = write_corpus(tmp_path, train_pages=pages)
    training_df = training.prepare_training_set(spark, corpus, store.root)
    assert_same_rows(training_df, [(2, 0, body.strip(), 1.0)])
    expected_report = {
        "input_rows": 6,
        "unlabelled": 2,
        "copies": 1,
        "too_short": 2,
        "kept": 1,
    }
    assert store.read("drop_report").first().asDict() == expected_report


def test_rerun_overwrites_exports(spark, tmp_path, store):
    for body in ("primeiro", 'o "Voto", sim'):
        corpus = write_corpus(
            tmp_path, train_pages=[(1, body, 3)], test_pages=[(2, body)]
        )
        exports_df = files.clean_and_export(spark, corpus, store.root)
    assert exports_df.count() == 4
    part_files = Path(store.location("train_basico")).glob("*.csv")
    records = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert records == [{"Id": "1", "Category": "3", "Body_basica": 'o "voto", sim'}]


def test_end_to_end_from_archived_files(spark, odd_corpus, store):
    assert_same_rows(
        files.run_corpus_end_to_end(spark, odd_corpus, store.root), EXPECTED_EXPORTS
    )
    assert store.child("tables").read("quarantine").count() == 2
    assert store.child("profile").read("corpus_summary").first().train_rows == 2
    assert store.child("profile").read("class_examples").count() == 1
    assert store.child("comparison").read("stage_comparison").count() == 3


def test_end_to_end_from_archived_files_resumes_after_interruption(
    spark, odd_corpus, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preprocessing, "write_exports", stop)
        files.run_corpus_end_to_end(spark, odd_corpus, store.root)
    monkeypatch.setattr(end_to_end, "load_delivery", stop)
    monkeypatch.setattr(end_to_end, "profile_corpus", stop)
    assert_same_rows(
        files.run_corpus_end_to_end(spark, odd_corpus, store.root), EXPECTED_EXPORTS
    )


def test_interrupted_run_resumes_unless_input_changed(
    spark, tmp_path, store, monkeypatch
):
    dictionaries = Corpus(spark, write_corpus(tmp_path / "corpus"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    source = CsvFolder(spark, str(input_dir))

    def run_until_interrupted(content):
        (input_dir / "train.csv").write_text(content)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(preprocessing, "write_exports", stop)
            end_to_end.run_end_to_end(source, dictionaries, store)

    run_until_interrupted("Id,Body,Category\n5,antigo,1\n")
    run_until_interrupted(TRAIN_CSV)
    monkeypatch.setattr(end_to_end, "load_delivery", stop)
    monkeypatch.setattr(end_to_end, "profile_corpus", stop)
    assert_same_rows(
        end_to_end.run_end_to_end(source, dictionaries, store), EXPECTED_EXPORTS
    )


def test_cli_lists_and_runs_jobs(odd_corpus, store, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog())
    assert (
        cli.main(["run", "label_counts", "--data", odd_corpus, "--output", store.root])
        == 0
    )
    result_df = store.child("label_counts").read("result")
    assert_matches_sql(result_df, inspection.LABEL_COUNTS_SQL, odd_corpus)


def test_cli_loads_explicit_paths_and_passes_settings(tmp_path, store):
    (tmp_path / "treino 1.txt").write_text("Id,Body,Category\n1,voto agravo voto,4\n")
    assert (
        cli.main(
            ["load", "--train", f"{tmp_path}/treino 1.txt", "--output", store.root]
        )
        == 0
    )
    run_args = [
        "run",
        "top_clean_words",
        "--data",
        store.root,
        "--output",
        store.root,
        "--set",
    ]
    assert cli.main([*run_args, "top_n=1", "--set", "merge_copies=false"]) == 0
    assert_same_rows(store.child("top_clean_words").read("result"), [(1, "voto", 2)])
    with pytest.raises(SystemExit):
        cli.main([*run_args, "bins=3"])


def test_cli_load_creates_corpus_with_built_in_dictionaries(spark, tmp_path, store):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "train.csv").write_text(
        "Id,Body,Category\n1,O voto é do STF,4\n"
    )
    assert cli.main(["load", str(tmp_path / "inbox"), "--output", store.root]) == 0
    top_words_df = catalog()["top_clean_words_by_class"](spark, store.root)
    assert_same_rows(top_words_df, [(4, "Sentenca", 1, "voto", 1)])
