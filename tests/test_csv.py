"""Tests for reading and writing CSV. All malformed files are synthetic."""

import bz2
import csv
import gzip
import io
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lauda.plans.loading import load_delivery
from lauda.queries import files
from lauda.sources.csv_delivery import CsvArchive, CsvFolder
from lauda.sources.csv_exports import write_csv
from lauda.sources.csv_folder import read_csv_folder
from lauda.sources.csv_records import HEADERS, parse_records, split_header_and_records
from tests.support import assert_same_rows

RESULT_COLUMNS = ["id", "body", "category", "problem"]


@pytest.fixture
def parse(table):
    def run(text, kind="train"):
        raw_df = split_header_and_records(
            table([(kind, text)], "file_kind string, csv_text string")
        )
        return [
            row.problem or row[:3]
            for row in parse_records(raw_df).select(RESULT_COLUMNS).collect()
        ]

    return run


def write_csv_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def test_records_are_validated_independently(parse):
    cases = [
        ('1," a, ""b""\r\n\n\\",3', (1, ' a, "b"\r\n\n\\', 3)),
        ('"-2", NA ,""', (-2, " NA ", None)),
        ('3,"",', (3, None, None)),
        ("0000000000000000000004,a\rb,-0", (4, "a\rb", 0)),
        ("-9223372036854775808,null,1", (-(2**63), "null", 1)),
        ('5,st"ray,1', "bad_quoting"),
        ('6,"closed"early,1', "bad_quoting"),
        ("7,a", "wrong_field_count"),
        ("8,a,1,", "wrong_field_count"),
        (" ", "wrong_field_count"),
        *[
            (f"{bad_id},a,1", "bad_id")
            for bad_id in ("", "+1", " 1", "1.0", "٣", 2**63, '"1\n"')
        ],
        ("9,a,três", "bad_category"),
        ('10,"cut off\n11,a,1', "bad_quoting"),
    ]
    text = "\N{BOM}Id,Body,Category\r\n" + "\r\n\n".join(record for record, _ in cases)
    assert parse(text) == [outcome for _, outcome in cases]


@pytest.mark.parametrize(
    ("text", "kind", "outcome"),
    [
        (None, "train", ["empty_file"]),
        ("\N{BOM}\r\n", "train", ["empty_file"]),
        ("Id,Body\n1,a", "train", ["wrong_header"]),
        ("id,body\n1,a", "test", ["wrong_header"]),
        ('Id,Body,x"\n1,a', "test", ["wrong_header"]),
        ("Id,Body\n1,a", "other", ["unknown_kind"]),
        ("Id,Body", "test", []),
        ('"Id","Category"\n1,4', "submission", [(1, None, 4)]),
    ],
)
def test_header_validation_applies_to_whole_file(parse, text, kind, outcome):
    assert parse(text, kind) == outcome


def test_large_field_does_not_cause_stack_overflow(parse):
    assert parse('Id,Body\n1,"' + 'a""\n' * 200_000 + '"', "test") == [
        (1, 'a"\n' * 200_000, None)
    ]


def reference_valid_records(archived_file):
    """Yield the valid records of an archived file, using Python's CSV reader as the reference."""
    text = (archived_file["csv_text"] or "").removeprefix("\N{BOM}")
    reader = csv.reader(io.StringIO(text, newline=""), strict=True)
    header = HEADERS[archived_file["file_kind"]]

    def is_int64(value):
        digits = value.removeprefix("-")
        return digits.isascii() and digits.isdigit() and -(2**63) <= int(value) < 2**63

    try:
        if next(reader, None) != header:
            return
        for fields in reader:
            record = dict(zip(header, fields))
            category = record.get("Category")
            if (
                len(fields) == len(header)
                and is_int64(record["Id"])
                and is_int64(category or "0")
            ):
                page = (
                    int(record["Id"]),
                    record.get("Body") or None,
                    int(category) if category else None,
                )
                yield archived_file["file_id"], archived_file["file_kind"], *page
    except csv.Error:
        return


@pytest.mark.parametrize("job", [files.csv_corpus_scan, files.load_corpus_files])
def test_archive_load_matches_strict_csv_reader(spark, medium_corpus, job):
    archive = pq.read_table(f"{medium_corpus}/corpus_files.parquet").to_pylist()
    assert_same_rows(
        job(spark, medium_corpus),
        [row for f in archive for row in reference_valid_records(f)],
    )


def test_unpacking_into_many_folders_preserves_records(table):
    texts = [
        None,
        "",
        "Id,Body",
        "Id,Body\n8,z\r",
        'Id,Body\n1,"cut\noff',
        "Id,Body\n1,é\n",
        "x",
    ]
    rows = [(i - 300, "test", texts[i % 7]) for i in range(700)]
    archive_df = table(rows, "file_id long, file_kind string, csv_text string")
    columns = ["file_id", "file_kind", *RESULT_COLUMNS, "rejected"]
    unpacked_df = CsvArchive(archive_df).records()
    assert_same_rows(
        unpacked_df.select(columns),
        parse_records(split_header_and_records(archive_df)).select(columns),
    )
    assert unpacked_df.filter("file_id = -297").first().file_name == "test/-297.csv"


def test_loading_writes_tables_quarantine_and_report(tmp_path, store):
    contents = {
        "train.csv": "Id,Body,Category\n1,a,3\nx,b,3\n",
        "train/17.csv": "Id,Body,Category\n1,a,3\n",
        "train/latin 1+%.csv": b"Id,Body,Category\n1,r\xe9u,3\n",
        "test/empty.csv": "",
        "sample_submission.csv": "Id,Category\n5,0\n",
        "notes.txt": "call the registry",
    }
    delivery = CsvFolder(store.spark, write_csv_files(tmp_path / "in box", contents))
    assert load_delivery(delivery, store).count() == 3
    assert store.read("train_pages").filter("file_id = 17").count() == 1
    assert store.read("submission_template").columns == ["id", "category", "file_id"]
    assert dict(store.read("quarantine").select("file_name", "problem").collect()) == {
        "train.csv": "bad_id",
        "train/latin 1+%.csv": "not_utf8",
        "test/empty.csv": "empty_file",
        "notes.txt": "unknown_kind",
    }
    assert_same_rows(
        store.read("load_report"),
        [("train", 3, 2, 2), ("test", 2, 0, 1), ("submission", 2, 1, 0), ("", 0, 0, 1)],
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("chunk_lines", [1, 2, 7])
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, tiny_splits, chunk_lines
):
    rng = random.Random(chunk_lines)

    def make_record(row_id):
        fragments = ["réu", "\n", "\r\n", '""', ",", "\n1,x,2\n", "𝐀"]
        body = "".join(rng.choices(fragments, k=row_id % 9))
        variants = [
            f'{row_id},"{body}",3',
            f'{row_id},st"ray,3',
            f'{row_id},"{body}"x,3',
            "",
        ]
        return rng.choices(variants, [8, 1, 1, 1])[0] + rng.choice(["\n", "\r\n"])

    contents = {
        "train/1.csv": "\N{BOM}Id,Body,Category\r\n"
        + "".join(map(make_record, range(300))),
        "train/2.csv": "Id,Body,Category\n"
        + "".join(map(make_record, range(200)))
        + '7,"end",1',
        "train/3.csv": "Codigo,Texto\n" + "".join(map(make_record, range(50))),
        "test/4.csv": "Id,Body\n7,y\n8,z\r",
        "test/5.csv": "\N{BOM}Id,Body\n8,z\r",
        "test/6.csv": "\N{BOM}\n\r\n\n\nId,Body\n8,z\r\n",
        "test/7.csv": 'Id,Body\n1,a\n2,"open\n' + "3,b\n" * 600,
        "test/8.csv": 'Id,Body\n"1\n\n","open\r\n\n',
        "test/9.csv.gz": gzip.compress(b"Id,Body\n1,a\n"),
        "test/10.csv": "\n\n\n",
        "test/11.csv": b"Id,Body\n1,a\n2,r\xe9u",
        "test/12.csv": "Id,Body",
        "test/13.csv.lz4": pa.compress(b"Id,Body\n1,a\n", "lz4", asbytes=True),
    }
    folder = write_csv_files(tmp_path, contents)
    chunked_df = read_csv_folder(
        spark, folder, whole_file_bytes=0, chunk_lines=chunk_lines
    )
    assert_same_rows(chunked_df, read_csv_folder(spark, folder))
    outcomes = dict(
        chunked_df.selectExpr("file_name", "coalesce(body, problem)").collect()
    )
    edge_case_outcomes = [
        outcomes[f"test/{name}"] for name in ("5.csv", "6.csv", "8.csv", "9.csv.gz")
    ]
    assert edge_case_outcomes == ["z\r", "z", "bad_quoting", "a"]
    assert outcomes["test/13.csv.lz4"] == "compressed"


def test_compressed_files_match_uncompressed_files(spark, tmp_path):
    texts = {
        "train/1.csv": "Id,Body,Category\n"
        + '7,"réu,\r\n""a""",3\r\nx,y\n' * 400
        + "8,end,1",
        "test/2.csv": '\N{BOM}Id,Body\r\n1,a\r\n2,"open\n3,b',
        "test/3.csv": "",
        "test/4.csv": "Codigo,Texto\n1,a\n",
    }
    compressors = {"": bytes, ".gz": gzip.compress, ".bz2": bz2.compress}
    compressors[".zst"] = lambda data: pa.compress(data, "zstd", asbytes=True)
    contents = {
        name + suffix: compress(text.encode())
        for suffix, compress in compressors.items()
        for name, text in texts.items()
    }
    row_counts = {suffix: Counter() for suffix in compressors}
    for row in read_csv_folder(
        spark, write_csv_files(tmp_path, contents), chunk_lines=7
    ).collect():
        record = row.asDict()
        row_counts[record.pop("file_name").partition(".csv")[2]][
            tuple(record.values())
        ] += 1
    assert row_counts[""].total() == 805
    assert (
        row_counts[""] == row_counts[".gz"] == row_counts[".bz2"] == row_counts[".zst"]
    )


def test_null_markers_apply_to_whole_file_and_chunked_reads(spark, tmp_path):
    text = 'Id,Body,Category\n1,NA,2\n2,"null",NA\n3,NA ,\nNA,x,1\n'
    folder = write_csv_files(tmp_path, {"train.csv": text})
    null_markers = ["NA", "null"]
    expected = [(1, None, 2, None), (2, None, None, None), (3, "NA ", None, None)]
    for records_df in (
        CsvFolder(spark, folder, null_markers).records(),
        read_csv_folder(spark, folder, None, null_markers, whole_file_bytes=0),
    ):
        result_df = records_df.select("id", "body", "category", "problem")
        assert_same_rows(result_df, [*expected, (None, None, None, "bad_id")])
    assert read_csv_folder(spark, folder).filter("body = 'NA'").count() == 1


def test_unclosed_quote_does_not_produce_oversized_row(spark, tmp_path):
    folder = write_csv_files(
        tmp_path, {"test.csv": 'Id,Body\n1,a\n2,"open\n' + "3,b\n" * 1_000}
    )
    rows = read_csv_folder(spark, folder, whole_file_bytes=0, chunk_lines=10).collect()
    assert Counter(row.problem for row in rows) == {None: 1, "bad_quoting": 1}
    assert max(len(row.rejected or "") for row in rows) < 100


def test_export_round_trips_special_characters(table, store):
    texts = [
        "",
        "null",
        "NA",
        ' a, "b" ',
        "\\",
        '\\"',
        '"',
        '""',
        "#x",
        "\0\x01",
        "\N{BOM}é𝐀",
    ]
    rows = [(page_id, None, text) for page_id, text in enumerate(texts)]
    pages_df = table(rows, "id long, category long, body string")
    assert_same_rows(write_csv(store, "pages", pages_df), rows)
