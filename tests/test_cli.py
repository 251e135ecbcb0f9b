"""End-to-end CLI tests, from CSV ingestion to the dashboard tables."""

from pathlib import Path

import pytest

from tests.support import CSV_HEADER, assert_matches_sql, assert_same_rows
from tollcast.cli import main
from tollcast.plans.catalogue import QUERIES

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path: Path):
    """Return a CLI runner that expands `@` to a temporary directory containing `deaths.csv`."""
    lines = [
        f"{name},{name * 3},{year},10"
        for name in "ABCDEF"
        for year in range(1990, 2010)
    ]
    (tmp_path / "deaths.csv").write_text(
        "\n".join([CSV_HEADER, *lines, "A,AAA,1990-91,1"])
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def read(spark, tmp_path: Path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_pipeline_stages_run_end_to_end(spark, run, read, tmp_path):
    run("land @deaths.csv --landing @landing")
    run("publish --landing @landing --topic @topic")
    run(
        "consume --topic @topic --results @results --quarantine @quarantine --progress @progress"
    )
    assert_same_rows(
        read("quarantine").select("reason", "headers.file_name"),
        [("bad_year", "deaths.csv")],
    )

    run("watch health --topic @topic --output @health --progress @watched")
    assert_same_rows(
        read("health").select("message_count", "malformed_count", "late_count"),
        [(121, 0, 0)],
    )
    run("follow board --results @results --output @board --progress @followed")
    assert_same_rows(
        read("board").select("entity", "total_deaths"),
        [(name, 200) for name in "ABCDEF"],
    )

    run("report --results @results --output @opening")
    assert_same_rows(
        read("opening/current/cards"),
        [(0, 1000, 100.0, "A", 200, 5, "1,000", "100.0%")],
    )
    row_counts = {
        table_name: read(f"opening/current/{table_name}").count()
        for table_name in ("options", "bounds", "rows", "lines")
    }
    assert row_counts == {"options": 6, "bounds": 1, "rows": 100, "lines": 200}
    run("summarise --results @results --output @recent --entities --year-from 2005")
    assert_same_rows(
        read("recent/panels").filter("label = 'all'").select("value"),
        [(300.0,), (6.0,)],
    )

    run("export --results @results --output @export --entities B F --year-to 1990")
    exported_df = spark.read.csv(str(tmp_path / "export"), header=True)
    assert_same_rows(
        exported_df.select("entity", "year"), [("B", "1990"), ("F", "1990")]
    )


def test_file_ingested_on_two_days_is_duplicated_until_compaction(run, read, capsys):
    for day in ("2024-03-04", "2024-03-05", "2024-03-05"):
        run(f"chain @deaths.csv --output @chain --day {day}")
    assert capsys.readouterr().out.count("|2009|120 ") == 2
    run("compact --results @chain/results --output @compacted")
    assert_same_rows(read("compacted").groupBy("removed").count(), [(1, 120)])


def test_backfilled_fallback_rows_can_be_rescored(run, read, awkward_dir):
    run(
        f"backfill --observations {awkward_dir}/observations.parquet --results @results --quarantine @quarantine"
    )
    run("rescore --results @results --output @rescored")
    assert read("rescored").count() == read("results").count()
    assert_same_rows(
        read("rescored").filter("rescored").select("model_rmse").distinct(), [(None,)]
    )


def test_queries_can_be_listed_and_run(run, read, awkward_dir, capsys):
    run("list")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    run(f"query deaths_by_code {awkward_dir} --save-as @map")
    assert_matches_sql(read("map"), "deaths_by_code", awkward_dir)


@pytest.mark.parametrize(
    "line", ["", "query no_such_query @", "query kpi_cards @ --conf no-value"]
)
def test_invalid_arguments_print_usage(run, capsys, line):
    with pytest.raises(SystemExit):
        run(line)
    assert "usage: tollcast" in capsys.readouterr().err
