"""Contract tests for all operators: empty input, passthrough columns and use of the checkpoint directory."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text
from tests.support import assert_same_rows, to_tuples
from tollcast import llm
from tollcast.llm import (
    bpe,
    decontamination,
    line_dedup,
    quality_classifier,
    quality_rules,
    simhash,
    toxicity,
)
from tollcast.llm.scratch import Scratch
from tollcast.llm.sharding import assign_shards
from tollcast.llm.substring_dedup import dedup_substrings
from tollcast.llm.token_counts import TokenCountCache
from tollcast.session import literal_frame, new_run_dir, get_checkpoint_dir

OPERATOR_NAMES = [
    "substrings",
    "rules",
    "quality",
    "benchmark",
    "bpe",
    "lines",
    "toxicity",
    "simhash",
    "counts",
    "shards",
]

TEXTS = [generate_text(0, 60), generate_text(0, 60), generate_text(1, 60), None]


@pytest.fixture(scope="module")
def operators(spark, byte_bpe):
    benchmark = literal_frame(
        spark, [(1, generate_text(1, 12))], "item_id long, text string"
    )
    labels = literal_frame(
        spark, [(0, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int"
    )
    vocabulary = bpe.read_vocabulary(byte_bpe)
    return {
        "substrings": dedup_substrings,
        "rules": lambda docs: quality_rules.apply_quality_rules(
            quality_rules.measure(docs)
        ),
        "quality": lambda docs: quality_classifier.score_quality(
            docs, quality_classifier.train_quality_network(docs, labels, steps=2)
        ),
        "benchmark": lambda docs: decontamination.remove_contaminated_spans(
            docs, benchmark
        ),
        "bpe": lambda docs: bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
        "lines": line_dedup.dedup_lines,
        "toxicity": lambda docs: toxicity.score_toxicity(
            docs, toxicity.train_toxicity_model(docs, labels)
        ),
        "simhash": simhash.near_duplicate_groups,
        "counts": lambda docs: TokenCountCache(
            spark, new_run_dir(spark, "test"), byte_bpe
        ).count_tokens(docs),
        "shards": lambda docs: assign_shards(docs, 2),
    }


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_handles_empty_input_and_column_name_collisions(documents, operators, name):
    docs = documents(TEXTS)
    baseline_df = operators[name](docs)
    empty_df = operators[name](documents([]))
    assert empty_df.dtypes == baseline_df.dtypes and to_tuples(empty_df) == []

    # Any name that appears as a string literal in the package source could be a temporary column.
    source = "".join(
        file.read_text("utf-8") for file in Path(llm.__file__).parent.glob("*.py")
    )
    literal_names = set(re.findall(r'"([a-z_]+)"', source)) | set(
        re.findall(r'spare_name\(\w+, "(\w+)"', source)
    )
    internal_columns = {
        "_key",
        "_key_",
        "_part",
        "_found",
        "_fields",
        "_doc_rank",
        "_lines",
        "_group",
        "_digest",
        "_count",
    }
    extra_columns = sorted(
        (literal_names | internal_columns | set(baseline_df.columns))
        - set(docs.columns)
    ) + ["dotted.name"]
    result_df = operators[name](
        docs.withColumns(dict.fromkeys(extra_columns, F.lit("mine")))
    )
    passthrough_columns = [
        f"`{column}`" for column in extra_columns if column not in baseline_df.columns
    ]
    assert sorted(result_df.columns) == sorted({*extra_columns, *docs.columns})
    expected = [
        (*row, *["mine"] * len(passthrough_columns)) for row in to_tuples(baseline_df)
    ]
    assert_same_rows(
        result_df.select(*baseline_df.columns, *passthrough_columns),
        expected,
        tolerance=1e-5,
    )


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_handles_invalid_utf8(documents, operators, name):
    # Deliberately corrupt the synthetic text by appending invalid UTF-8 bytes.
    corrupted_df = documents(TEXTS[:2]).withColumn(
        "text", F.concat("text", F.unhex(F.lit("ff20c3")).cast("string"))
    )
    assert len(to_tuples(operators[name](corrupted_df).drop("text"))) == 2


@pytest.mark.parametrize("name", ["benchmark", "lines"])
def test_plans_avoid_python_udfs_and_cross_joins(
    documents, operators, name, monkeypatch, capsys
):
    original_store = Scratch.store
    monkeypatch.setattr(
        Scratch, "store", lambda self, df: df.explain() or original_store(self, df)
    )
    operators[name](documents(TEXTS)).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_filters_preserve_input_columns(documents):
    docs = documents(TEXTS[1:3]).withColumns(
        {name: F.lit("mine") for name in ("toxicity", "_document", "n_removed")}
    )
    neutral_model = toxicity.ToxicityModel(np.zeros(32**4, np.float32), (), np.zeros(3))
    assert_same_rows(
        line_dedup.drop_repeated_lines(toxicity.drop_toxic(docs, neutral_model)), docs
    )


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with Scratch(spark, "leftovers") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert list(Path(get_checkpoint_dir(spark)).glob("*/leftovers-*/*/*.parquet"))
    assert not list(Path(get_checkpoint_dir(spark)).glob("*/leftovers-*/*"))
