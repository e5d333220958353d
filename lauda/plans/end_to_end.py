"""Resumable end-to-end pipeline from delivered CSV files to the reports and the four exports."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.operators.stop_lists import to_stop_words_df
from lauda.plans import preprocessing
from lauda.plans.loading import load_delivery
from lauda.plans.profiling import profile_corpus
from lauda.sources.corpus import Corpus
from lauda.sources.csv_delivery import CsvDelivery
from lauda.sources.store import TableStore

log = logging.getLogger(__name__)

_PROGRESS, _FINISHED = "progress", "finished"


def run_end_to_end(
    delivery: CsvDelivery, dictionaries: Corpus, store: TableStore
) -> DataFrame:
    """Run the load, profile, clean, compare and export steps, and return the export summary.

    ``dictionaries`` supplies the class names and stop words. Each step reads only the published
    output of earlier steps and writes a checkpoint marker on completion. An interrupted run
    resumes from its first incomplete step unless its inputs have changed.
    """
    class_labels = dictionaries.table("class_labels")
    stop_words = dictionaries.stop_words()
    general_stop_words = dictionaries.stop_words("general")
    raw_store, stage_store, export_store = map(
        store.child, ("tables", "stages", "exports")
    )

    def read_splits() -> list[DataFrame]:
        return [
            raw_store.read(table).drop("file_id")
            for table in ("train_pages", "test_pages")
        ]

    steps = {
        "load": lambda: load_delivery(delivery, raw_store),
        "profile": lambda: profile_corpus(
            *read_splits(), class_labels, general_stop_words, store.child("profile")
        ),
        "clean": lambda: stage_store.write_all(
            preprocessing.clean_splits(*read_splits(), stop_words)
        ),
        "compare": lambda: preprocessing.compare_stages(
            stage_store.read("train"), class_labels, store.child("comparison")
        ),
        "export": lambda: preprocessing.write_exports(
            {split: stage_store.read(split) for split in ("train", "test")},
            export_store,
        ),
    }
    stop_word_dfs = [
        to_stop_words_df(store.spark, words)
        for words in (stop_words, general_stop_words)
    ]
    settings = [
        *(_checksum(table) for table in (*stop_word_dfs, class_labels)),
        *delivery.null_markers,
    ]
    input_hash = hashlib.sha256(
        repr((_checksum(delivery.listing()), settings)).encode()
    ).hexdigest()

    checkpoint_dir = _resolve_checkpoint_dir(store, input_hash)
    for name, step in steps.items():
        if store.files.exists(f"{checkpoint_dir}/{name}"):
            log.info("Step %s was finished before the stop.", name)
            continue
        step()
        store.files.touch(f"{checkpoint_dir}/{name}")
    summary = preprocessing.describe_exports(preprocessing.read_exports(export_store))
    saved_summary = store.write("export_summary", summary)
    store.files.touch(f"{checkpoint_dir}/{_FINISHED}")
    return saved_summary


def _resolve_checkpoint_dir(store: TableStore, input_hash: str) -> str:
    """Reuse the last run's directory if it is unfinished with the same inputs, else create one."""
    last_run_dir = store.find(_PROGRESS)
    exists = store.files.exists
    if (
        last_run_dir
        and exists(f"{last_run_dir}/{input_hash}")
        and not exists(f"{last_run_dir}/{_FINISHED}")
    ):
        return last_run_dir
    with store.new_version(_PROGRESS) as path:
        store.files.touch(f"{path}/{input_hash}")
    return path


def _checksum(df: DataFrame) -> tuple:
    return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())
