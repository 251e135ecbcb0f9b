"""Small edge-case tables covering nulls, ties, duplicates, extreme values, special characters and a hot key.

All data is synthetic, including the deliberately corrupted files and payloads.
"""

import random
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import CSV_HEADER, timestamp_at, make_payload
from tollcast.session import literal_frame
from tollcast.sources.tables import TABLE_SCHEMAS

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
HOT_ENTITY = "Hotland"
HOT_YEAR = 2015
HOT_BATCH = 7

ENTITY_NAMES = [
    *(
        "Aland",
        "aland",
        " Aland",
        "Aland  ",
        "B  land",
        "B land",
        "Zed",
        "",
        "NaN",
        "null",
    ),
    *(
        "Éland",
        "Éland",
        "ﾅﾐ",
        "\U00020bb7land",
        'Port "Old, Town"',
        "back\\slash\\",
        "#1",
    ),
    *("\U00020bb7" * 100, "x" * 101, HOT_ENTITY),
]
CODES = [None, "NaN", '"NaN"', "", "ALA", "ala", " A ", "0123456789", "0123456789X"]
YEARS = [*range(2008, 2020), *range(2008, 2020), -15, -5, 0, 98, 1899, 1950, 2109]
DEATH_COUNTS = [0, 0, 0, 1, 5, 5, 12, 40, 333, 9000, -9]

# Falls in the hour that daylight saving time skips on 10 March 2024 in the test session's time zone.
DST_GAP_TIMESTAMP = timestamp_at(2.5 * 3600, days=6)


def write_tables(
    spark: SparkSession,
    output_dir: Path,
    tables: dict[str, list[tuple]],
    num_files: int = 3,
) -> str:
    """Write each table as a multi-file Parquet directory. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        df = literal_frame(spark, tables.get(name, []), schema)
        df.repartition(num_files).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    return {
        "uploads": _generate_uploads(rng),
        "topic_messages": _generate_messages(rng),
        "observations": _generate_observations(rng),
        "stored_predictions": _generate_predictions(rng, 900),
        "legacy_predictions": [
            (
                row_id,
                entity,
                '"NaN"' if code is None else code,
                year,
                deaths,
                predicted,
                created_at,
            )
            for row_id, entity, code, year, deaths, predicted, _, _, created_at in _generate_predictions(
                rng, 300
            )
        ],
        "selections": [
            (1, None, None, None, None),
            (2, [], 2010, 2012, 1),
            (3, ["Aland", "Aland", None, "", HOT_ENTITY], None, 2015, 0),
            (4, [None], None, None, None),
            (5, [], 2015, 2010, 0),
            (6, None, INT_MIN, 0, -100),
            (7, [], 2101, INT_MAX, None),
            (8, ["Nowhere"], None, None, 0),
            (9, None, None, None, None),
            (10, [], None, -10, 0),
        ],
        "drifting_observations": _generate_observations(rng),
    }


def _random_report(rng: random.Random) -> tuple:
    entity, year = (
        (HOT_ENTITY, HOT_YEAR)
        if rng.random() < 1 / 3
        else (rng.choice(ENTITY_NAMES), rng.choice(YEARS))
    )
    return entity, rng.choice(CODES), year, rng.choice(DEATH_COUNTS)


def _random_timestamp(rng: random.Random):
    return rng.choice(
        [
            None,
            timestamp_at(),
            timestamp_at(-1e-6),
            DST_GAP_TIMESTAMP,
            timestamp_at(rng.randrange(99) + 0.123456, days=14),
            timestamp_at(days=35),
        ]
    )


def _inject_nulls(rng: random.Random, values: tuple) -> tuple:
    return tuple(None if rng.random() < 0.04 else value for value in values)


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = [
        (
            obs_id,
            rng.choice([HOT_BATCH, -3, rng.randrange(120)]),
            *_inject_nulls(rng, _random_report(rng)),
            _random_timestamp(rng),
        )
        for obs_id in range(-5, 900)
    ]
    rows += [
        (1000 + year, 500, "Flat", "FLA", year, 7, timestamp_at())
        for year in range(1990, 2020)
    ]
    rows += [
        (4000, 501, None, None, None, None, None),
        (4001, 502, "Lonely", None, 2000, 3, timestamp_at()),
    ]
    rows += [
        (4002, 503, "Vast", "VAS", INT_MIN, INT_MAX, timestamp_at()),
        (4003, 503, "Vast", "VAS", INT_MAX, INT_MIN, timestamp_at()),
    ]
    return rows + rng.sample(rows, 60) + [rows[20]] * 40


def _generate_predictions(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for row_id in range(count):
        entity, code, year, deaths = _random_report(rng)
        r2 = rng.choice(
            [
                0.9,
                0.5,
                -0.2,
                rng.random(),
                float("nan"),
                float("-inf") if "land" in entity else 1.0,
            ]
        )
        model_scores = (
            rng.choice([0.0, -1.5, rng.uniform(0, 1.8 * abs(deaths))]),
            rng.uniform(0, 9),
            r2,
        )
        scores = model_scores if rng.random() < 0.7 else (1.05 * deaths, None, None)
        rows.append(
            (row_id, entity, code, year, deaths, *scores, _random_timestamp(rng))
        )
    return [
        *rows,
        (
            -1,
            "two\nlines\r\nor three\r",
            "\t",
            INT_MIN,
            INT_MAX,
            1e-7,
            None,
            None,
            timestamp_at(),
        ),
        (-2, "﻿marked", '"', INT_MAX, INT_MAX, 1e12, 0.0, 0.0, timestamp_at()),
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    payload_timestamps = [
        "2024-03-03T23:55:00",
        "2024-03-03T23:54:59.999999",
        "2024-03-04T00:00:00.000001",
        "2024-02-30T00:00:00",
    ]
    payload_timestamps += [
        "2024-03-04 00:00:00",
        "2024-03-04T00:00:00.1234567",
        "2024-03-10T02:28:00",
        None,
        17,
    ]
    payloads = [
        None,
        b"",
        b"null",
        b"[]",
        b"{}",
        b'{"Entity": "cut',
        b"\xff\xfe{}",
        b'{"Entity": "A"} tail',
        b"7",
    ]
    payloads += [
        b'{"Entity": "a NaN \\" NaN", "Code": NaN, "Year": 2001.0, "Reported cholera deaths": 5.0}'
    ]
    payloads += [
        b'{"entity": "lower", "Year": "2001", "Extra": {"Year": 1}, "Flags": [NaN], "Sure": true}'
    ]
    payloads += [
        make_payload(deaths=INT_MAX + 1),
        make_payload(year=12.5),
        make_payload(entity=12, code=True),
        make_payload(deaths=2**70),
    ]
    for _ in range(400):
        entity, code, year, deaths = _inject_nulls(rng, _random_report(rng))
        payloads.append(
            make_payload(entity, year, deaths, code, rng.choice(payload_timestamps))
        )
    message_timestamps = [
        timestamp_at(),
        timestamp_at(60),
        timestamp_at(120.000001),
        timestamp_at(150),
        timestamp_at(3599.999999),
        timestamp_at(3600),
        DST_GAP_TIMESTAMP,
    ]
    return [
        (
            index,
            rng.choice([0, 0, 1, 5]),
            index,
            rng.choice(message_timestamps),
            payload,
        )
        for index, payload in enumerate(payloads)
    ]


def _generate_uploads(rng: random.Random) -> list[tuple]:
    def generate_csv_lines(count: int) -> list[str]:
        reports = (_inject_nulls(rng, _random_report(rng)) for _ in range(count))
        return [
            ",".join(_format_csv_field(value) for value in report) for report in reports
        ]

    raw_counts = [
        "5.0",
        "5.00",
        "12.5",
        "n/a",
        '"1,204"',
        " 7",
        "007",
        "-0",
        str(INT_MAX + 1),
        str(INT_MIN),
        "",
    ]
    files = [
        (timestamp_at(), "deaths.csv", f"{CSV_HEADER}\nReplaced,REP,2000,1\n"),
        (
            timestamp_at(),
            "deaths.csv",
            "\n".join([CSV_HEADER, *generate_csv_lines(300)]),
        ),
        (
            timestamp_at(-1),
            "deaths.csv",
            "﻿"
            + "\r\n".join(
                [
                    CSV_HEADER,
                    *generate_csv_lines(30),
                    "",
                    CSV_HEADER,
                    "short",
                    "A,B,2000,1,long",
                    "",
                ]
            ),
        ),
        (
            timestamp_at(),
            "Deaths.csv",
            '\n\n"Year",Notes,Entity,Reported cholera deaths\n2001,"a, b",Moved,4\n2002,,"",5.0\n',
        ),
        (
            timestamp_at(),
            "_hidden [1]:50%.csv.gz",
            "\n".join(
                [
                    CSV_HEADER,
                    *(f"Aland,ALA,2003,{raw_count}" for raw_count in raw_counts),
                ]
            ),
        ),
        (
            DST_GAP_TIMESTAMP,
            ".décès.csv",
            "\n".join([CSV_HEADER, *generate_csv_lines(40)]),
        ),
        (
            timestamp_at(days=1),
            "renamed.csv.bak",
            "Entity,Code,Year,Deaths,\nAland,ALA,2000,3,\n \n",
        ),
        (timestamp_at(days=2), "one row.csv", f"{CSV_HEADER}\nAland,ALA,2000,3\n"),
        (timestamp_at(days=3), "empty.csv", ""),
        (timestamp_at(days=3), "blank.csv", "﻿\r\n\n"),
        (timestamp_at(days=3), "header.csv", CSV_HEADER),
        (timestamp_at(days=3), "upper.CSV", f"{CSV_HEADER}\nAland,ALA,2000,3\n"),
        (timestamp_at(days=4), "notes.txt", "not a table"),
    ]
    return [(upload_id, *file) for upload_id, file in enumerate(files)]


def _format_csv_field(value) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text
