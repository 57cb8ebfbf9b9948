"""Round-trip tests for every CSV read path."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    make_archive_tables,
    assert_matches_sql,
    configured,
    rows,
    supplied,
    write_shop,
)
from tillwise.ingest import raw
from tillwise.plans.registry import discover_jobs
from tillwise.sources import csv_folders
from tillwise.sources.archive import ExportArchive
from tillwise.sources.csv_folders import ExportFolders
from tillwise.sources.filesystem import Location

HEADER = 'a,"b\n2",c'

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 250,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def make_random_records() -> list[list[str | None]]:
    """Generate records of one to four fields that exercise CSV parsing edge cases."""
    rng = random.Random(8)
    fragments = [
        "x",
        "é📦",
        ",",
        '"',
        "\n",
        "\r\n",
        "\\",
        " ",
        "NULL",
        "#",
        "007",
        "\n\n",
        "y" * 300,
    ]

    def random_field() -> str | None:
        return rng.choice(
            [None, "", "".join(rng.choices(fragments, k=rng.randint(1, 4)))]
        )

    records = (
        [random_field() for _ in range(rng.choice([1, 2, 3, 3, 3, 4]))]
        for _ in range(400)
    )
    return [record for record in records if record != [None]] + [["a", "b\n2", "c"]]


def encoded(record: list[str | None]) -> str:
    def quote_field(field: str) -> str:
        needs_quotes = field == "" or set(field) & set(',"\n')
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join("" if field is None else quote_field(field) for field in record)


RECORDS = make_random_records()
LINES = [HEADER, *map(encoded, RECORDS)]
CONTENT = "".join(f"{line}\n" for line in LINES).encode()


def assert_round_trip(exports) -> None:
    assert [file.header for file in exports.files] == [("a", "b\n2", "c")]
    actual = exports.records({exports.files[0]: 3}).select("fields", "ragged").collect()
    expected = [([*record, None, None][:3], len(record) != 3) for record in RECORDS]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.fixture
def archive(spark, tmp_path) -> ExportArchive:
    tables = make_archive_tables({1: {"t.csv": LINES, "old/t.csv": ["a", "1"]}})
    sparse_id_rows = [
        row | {"record_id": n * 10**9} for n, row in enumerate(tables["export_records"])
    ]
    orphan_row = {"record_id": -1, "file_id": 99, "record_text": "of no file"}
    tables["export_records"] = [*reversed(sparse_id_rows), orphan_row]
    return ExportArchive(spark, write_shop(tmp_path / "tables", **tables))


def test_archive_is_read_in_place(archive):
    assert_round_trip(archive)


def test_restored_file_matches_original_bytes(spark, archive, tmp_path):
    folders = archive.restore(root=Location(spark, tmp_path / "restored"))
    assert (Path(folders[1]) / "t.csv").read_bytes() == CONTENT
    assert (Path(folders[1]) / "old/t.csv").read_text() == "a\n1\n"
    assert_round_trip(ExportFolders(spark, folders))


def test_large_file_is_restored_in_parallel_as_ordered_part_files(
    spark, archive, tmp_path
):
    with configured(spark, SMALL_PARTITION_CONF):
        folders = archive.restore(root=Location(spark, tmp_path / "restored"))
    assert len(list((Path(folders[1]) / "t.csv").glob("part-*"))) > 4
    exports = ExportFolders(spark, folders)
    assert_round_trip(exports)
    assert [text for _, _, text in rows(exports.texts(exports.files))] == LINES[1:]


def test_large_file_handles_block_boundaries_inside_quoted_fields(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folders, "LARGE_FILE_BYTES", 1000)
    (tmp_path / "t.csv").write_bytes(CONTENT)
    with configured(spark, SMALL_PARTITION_CONF):
        assert_round_trip(ExportFolders(spark, {1: str(tmp_path)}))


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
@pytest.mark.parametrize("odd", ["a,b", " "])
def test_large_file_of_single_line_records_is_partitioned(
    spark, tmp_path, monkeypatch, line_break, odd
):
    monkeypatch.setattr(csv_folders, "LARGE_FILE_BYTES", 100)
    lines = ["a,b", *['"1,""2",', '"",x,surplus', odd] * 50]
    (tmp_path / "t.csv").write_bytes(line_break.join(lines).encode())
    exports = ExportFolders(spark, {1: str(tmp_path)})
    with configured(spark, SMALL_PARTITION_CONF):
        df = exports.records({exports.files[0]: 2}).withColumn(
            "task", spark_partition_id()
        )
        actual = df.collect()
    assert len({record.task for record in actual}) > 1
    assert Counter((*record.fields, record.ragged) for record in actual) == {
        ('1,"2', None, False): 50,
        ("", "x", True): 50,
        (" ", None, True) if odd == " " else ("a", "b", False): 50,
    }


@pytest.mark.parametrize(
    "job", ["orders_quality_report", "export_snapshot_diff", "stream_export_ingest"]
)
def test_jobs_accept_export_folders_as_input(spark, tmp_path, job):
    ExportArchive(spark, supplied("sf0.001")).restore(root=Location(spark, tmp_path))
    assert_matches_sql(
        discover_jobs()[job](spark, str(tmp_path)), job, supplied("sf0.001")
    )


def test_unclosed_quote_raises_error(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b\n1,"x\n2,y\n')
    exports = ExportFolders(spark, {1: str(tmp_path)})
    with pytest.raises(Exception, match="a quote is never closed"):
        exports.texts(exports.files).collect()


def test_registers_raw_views_regardless_of_line_endings(spark, tmp_path):
    (tmp_path / "Price List.csv").write_bytes(b"Code,Cost (R$)\r\n007,1.50\r\n008,2")
    (tmp_path / "unix.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / "unix.csv.bak").write_bytes(b"a,b\n3,4\n")
    (tmp_path / "._unix.csv").write_bytes(b"left by a file manager")
    (tmp_path / "old.csv").mkdir()
    views = raw.register_raw_views(ExportFolders(spark, {4: str(tmp_path)}))
    assert views == ["export_4_price_list", "export_4_unix"]
    prices_df = spark.sql("SELECT code, cost_r FROM export_4_price_list")
    assert rows(prices_df) == [("007", "1.50"), ("008", "2")]


def test_restore_prevents_path_traversal(spark, tmp_path):
    archive = ExportArchive(
        spark, write_shop(tmp_path, **make_archive_tables({1: {"../t.csv": ["a"]}}))
    )
    folders = archive.restore(root=Location(spark, tmp_path / "restored"))
    assert list(tmp_path.glob("**/t.csv")) == [Path(folders[1]) / "%2E." / "t.csv"]


def test_view_and_column_names_are_normalized_without_collisions(spark, tmp_path):
    files = {"a b.csv": "x,X\n1,2\n", "a_b.csv": "y\n3\n", "_notes.csv": "z\n4\n"}
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    views = raw.register_raw_views(ExportFolders(spark, {5: str(tmp_path)}))
    assert {view: spark.table(view).first().asDict() for view in views} == {
        "export_5_notes": {"z": "4"},
        "export_5_a_b": {"x": "1", "x__2": "2"},
        "export_5_a_b__2": {"y": "3"},
    }


def make_stray_quote_records(seed: int) -> list[str]:
    """Generate complete records with randomly placed quotes, delimited by Python's `csv.reader`."""
    rng = random.Random(seed)
    lines = [
        "".join(rng.choices('"""",,a ', k=rng.randint(1, 7))) + "\n" for _ in range(400)
    ]
    reader, boundaries = csv.reader(lines), [0]
    boundaries += (reader.line_num for _ in reader)
    return [
        "".join(lines[start:end])[:-1]
        for start, end in zip(boundaries, boundaries[1:-1])
    ]


@pytest.mark.parametrize(
    ("texts", "line_end"),
    [
        (['1,5" nail', "2,rope"] + ["3,sail"] * 60, ""),
        (['1,5" nail', "2,rope", '3,2" pipe', "4,sail"] * 30, "\r"),
        (
            ['1,5" nail', '2,"two\r\nlines"', '"a,b"c,d', *make_stray_quote_records(1)],
            "\r",
        ),
        (make_stray_quote_records(2), ""),
    ],
)
def test_quote_parsing_is_independent_of_file_size(
    spark, tmp_path, monkeypatch, texts, line_end
):
    lines = [text + line_end for text in ["a,b", *texts]]
    content = "".join(f"{line}\n" for line in lines)
    _, *parsed = csv.reader(io.StringIO(content, newline=""))
    expected = sorted(([*record, ""][:2], len(record) != 2) for record in parsed)
    (tmp_path / "_t.csv").write_bytes(content.encode())

    def read_records(exports) -> list[tuple]:
        collected = exports.records({exports.files[0]: 2}).collect()
        return sorted(
            ([field or "" for field in row.fields], row.ragged) for row in collected
        )

    archive_dir = write_shop(
        tmp_path / "tables", **make_archive_tables({1: {"t.csv": lines}})
    )
    assert read_records(ExportArchive(spark, archive_dir)) == expected
    assert read_records(ExportFolders(spark, {1: str(tmp_path)})) == expected
    monkeypatch.setattr(csv_folders, "LARGE_FILE_BYTES", 10)
    with configured(spark, SMALL_PARTITION_CONF):
        assert read_records(ExportFolders(spark, {1: str(tmp_path)})) == expected


def test_header_can_span_multiple_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_folders, "LARGE_FILE_BYTES", 10)
    (tmp_path / "t.csv").write_text('"' + "long\n" * 200 + '"\n1\n2\n')
    exports = ExportFolders(spark, {1: str(tmp_path)})
    with configured(spark, SMALL_PARTITION_CONF):
        assert rows(exports.texts(exports.files), "record_text") == [("1",), ("2",)]


@pytest.mark.parametrize("large_from", [1, 10**6])
def test_lines_after_unclosed_quote_are_flagged_as_ragged(
    spark, tmp_path, monkeypatch, large_from
):
    monkeypatch.setattr(csv_folders, "LARGE_FILE_BYTES", large_from)
    (tmp_path / "t.csv").write_text('a,b\n0,w\n1,"x\n2,y\n')
    exports = ExportFolders(spark, {1: str(tmp_path)})
    actual = rows(exports.records({exports.files[0]: 2}), "fields", "ragged")
    assert actual == [(["0", "w"], False), (["1", "x"], True), (["2", "y"], True)]
