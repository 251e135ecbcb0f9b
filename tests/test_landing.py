"""Tests for landing files by day and parsing them into reports. All data is synthetic, including malformed files."""

import csv
import io
import os
import random
from datetime import date

import pytest

from tests.support import CSV_HEADER, assert_same_rows, timestamp_at, to_tuples
from tollcast.jobs.producer import FLAGGED_LINES_SCHEMA, read_days
from tollcast.operators.csv_files import (
    split_into_line_blocks,
    parse_csv_reports,
    parse_landed_reports,
)
from tollcast.schemas import REPORT_COLUMNS, UPLOADS_SCHEMA
from tollcast.sources.landing import LandingZone
from tollcast.sources.store import AppendTable

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def read_landed_files(root) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_latest_upload_per_file_name_lands_byte_for_byte(spark, frame, tmp_path):
    uploads = [
        (3, timestamp_at(0), "a.csv", "too early"),
        (1, timestamp_at(9), "a.csv", "lower id"),
        (2, timestamp_at(9), "a.csv", "﻿é\r\nlast"),
        (4, timestamp_at(0), "A.csv", ""),
        (5, timestamp_at(days=1), "_odd: 50% [1].csv.gz", "not compressed"),
    ]
    manifest_df = LandingZone(spark, str(tmp_path)).land(frame(uploads, UPLOADS_SCHEMA))
    assert read_landed_files(tmp_path) == {
        "2024-03-04/a.csv": b"\xef\xbb\xbf\xc3\xa9\r\nlast",
        "2024-03-04/A.csv": b"",
        "2024-03-05/_odd: 50% [1].csv.gz": b"not compressed",
    }
    assert_same_rows(
        manifest_df.select("upload_id", "size_bytes", "replaced"),
        [(2, 11, 2), (4, 0, 0), (5, 14, 0)],
    )


def test_landing_overwrites_only_files_with_same_day_and_name(spark, frame, tmp_path):
    root = tmp_path / "a root with spaces, é and 100%"
    zone = LandingZone(spark, str(root))
    zone.land(
        frame(
            [
                (1, timestamp_at(), "a", "old"),
                (2, timestamp_at(), "b", "old"),
                (3, timestamp_at(days=1), "a", "old"),
            ],
            UPLOADS_SCHEMA,
        )
    )
    zone.land(frame([(4, timestamp_at(), "a", "new")], UPLOADS_SCHEMA))
    assert read_landed_files(root) == {
        "2024-03-04/a": b"new",
        "2024-03-04/b": b"old",
        "2024-03-05/a": b"old",
    }
    assert zone.days() == [MONDAY, TUESDAY]


def test_land_files_preserves_non_utf8_content(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "décès 100%+.csv").write_bytes(b"caf\xe9\r\n")
    LandingZone(spark, str(tmp_path / "zone")).land_files(
        [str(tmp_path / "in")], MONDAY
    )
    assert read_landed_files(tmp_path / "zone") == {
        "2024-03-04/décès 100%+.csv": b"caf\xe9\r\n"
    }


def test_land_files_includes_empty_and_hidden_files_and_keeps_latest_per_name(
    spark, tmp_path
):
    files = {
        "a/empty.csv": b"",
        "a/_x.csv": b"x",
        "a/.y.csv": b"y",
        "a/z.gz": b"newer",
        "b/z.gz": b"older",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    os.utime(tmp_path / "b/z.gz", (1e9, 1e9))
    zone = LandingZone(spark, str(tmp_path / "zone"))
    manifest_df = zone.land_files([f"{tmp_path}/a", f"{tmp_path}/b/*.gz"], MONDAY)
    assert read_landed_files(tmp_path / "zone/2024-03-04") == read_landed_files(
        tmp_path / "a"
    )
    assert_same_rows(
        manifest_df.select("size_bytes", "replaced"), [(0, 0), (1, 0), (1, 0), (5, 1)]
    )
    with pytest.raises(FileNotFoundError, match="Nothing matches"):
        zone.land_files([f"{tmp_path}/missing.csv"])


def test_each_landed_file_is_read_once_regardless_of_name(spark, frame, tmp_path):
    names = [
        "a.csv",
        "é 100%+[1]{b}*?#.csv",
        "a%20b.csv",
        "_a.csv",
        ".a.csv",
        "a:b.csv",
        "a.csv.gz",
        "a.csv.ZST",
    ]
    names += ["a.csv._COPYING_", "_a=b.csv", "_metadata.csv"]
    zone = LandingZone(spark, str(tmp_path / "é 100%"))
    zone.land(
        frame(
            [
                (n, timestamp_at(), name, f"\ufeff{CSV_HEADER}\r\nA,,2000,{n}\r\n")
                for n, name in enumerate(names)
            ],
            UPLOADS_SCHEMA,
        )
    )
    assert_same_rows(
        parse_landed_reports(zone.csv_lines()).select("reported_deaths", "file_name"),
        enumerate(names),
    )


def test_read_days_filters_by_day_and_quarantines_flagged_lines(spark, frame, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    content = f"{CSV_HEADER}\nAland,ALA,2000,5\n,ALA,2000,5\n\nAland,ALA,1990-91,5\nAland,,2000,n/a"
    zone.land(
        frame(
            [
                (1, timestamp_at(), "a.csv", content),
                (2, timestamp_at(days=1), "b.csv", content),
            ],
            UPLOADS_SCHEMA,
        )
    )
    quarantine = AppendTable(spark, str(tmp_path / "quarantine"), FLAGGED_LINES_SCHEMA)

    reports = read_days(zone, quarantine, "load", [TUESDAY, date(2030, 1, 1)])

    assert_same_rows(
        reports.select("file_name", "record_no"),
        [("b.csv", record_no) for record_no in (1, 2, 3, 4)],
    )
    assert_same_rows(
        quarantine.read(),
        [
            (TUESDAY, "b.csv", 2, ",ALA,2000,5", "no_entity"),
            (TUESDAY, "b.csv", 3, "Aland,ALA,1990-91,5", "no_year"),
            (TUESDAY, "b.csv", 4, "Aland,,2000,n/a", "no_deaths"),
        ],
    )


@pytest.fixture
def written_file() -> tuple[str, list[tuple]]:
    """Return `csv.writer` output with reordered columns and blank lines, along with the expected reports."""
    rng = random.Random(3)
    buffer = io.StringIO()
    reports = []
    buffer.write("﻿\r\nYear,Notes,Reported cholera deaths,Code,Entity\r\n")
    for record_no in range(1, 121):
        entity, code, notes = (
            "".join(rng.choices('ab ,"é\U00020bb7', k=rng.randrange(6)))
            for _ in range(3)
        )
        year = rng.randrange(-20, 2100)
        deaths = rng.choice([None, 0, 2**31 - 1])
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            quoting=rng.randrange(2),
        )
        writer.writerow([year, notes, deaths, code, entity])
        reports.append((record_no, entity or None, code or None, year, deaths))
    return buffer.getvalue().rstrip("\r\n"), reports


@pytest.mark.parametrize("split", [1, 7, 64, 1_000_000])
def test_landed_file_parsing_is_independent_of_split_size(
    spark, frame, tmp_path, written_file, set_conf, split
):
    content, expected = written_file
    set_conf("spark.sql.files.maxPartitionBytes", split)
    set_conf("spark.sql.files.maxPartitionNum", 16)
    zone = LandingZone(spark, str(tmp_path))
    zone.land(
        frame(
            [
                (1, timestamp_at(), "a.csv", content),
                (2, timestamp_at(), "_a.csv", content),
            ],
            UPLOADS_SCHEMA,
        )
    )
    assert_same_rows(
        parse_landed_reports(zone.csv_lines()).select("record_no", *REPORT_COLUMNS),
        expected * 2,
    )


@pytest.mark.parametrize("lines_per_block", [1, 7, 120, 1_000])
def test_upload_parsing_is_independent_of_block_size(
    frame, written_file, lines_per_block
):
    content, expected = written_file
    blocks = split_into_line_blocks(
        frame([(1, timestamp_at(), "a.csv", content)], UPLOADS_SCHEMA), lines_per_block
    )
    assert_same_rows(
        parse_csv_reports(blocks).select("record_no", *REPORT_COLUMNS), expected
    )


def test_only_32_bit_integers_are_parsed_as_numbers(frame):
    expected_by_cell = {
        "5": 5,
        "5.0": 5,
        "-7": -7,
        "007": 7,
        '"12"': 12,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    expected_by_cell |= dict.fromkeys(
        [
            "2147483648",
            "5.00",
            "12.5",
            "+5",
            " 5",
            "5 ",
            "1e3",
            '"1,204"',
            "n/a",
            "٥",
            "",
        ]
    )
    content = "\n".join(
        [CSV_HEADER, *(f"Aland,ALA,2000,{cell}" for cell in expected_by_cell)]
    )
    reports = parse_csv_reports(
        split_into_line_blocks(
            frame([(1, timestamp_at(), "a.csv", content)], UPLOADS_SCHEMA)
        )
    ).orderBy("record_no")
    assert to_tuples(reports.select("reported_deaths")) == [
        (value,) for value in expected_by_cell.values()
    ]
