"""Tests for reading records from files split across tasks, using a sequential parser as the reference.

All file contents, including the malformed records, are synthetic.
"""

import csv
from random import Random

import pytest
from claimloom.operators.columns import nullify_missing_strings
from claimloom.sources import records
from claimloom.sources.extracts import Extracts
from claimloom.sources.records import read_records
from claimloom.sources.schemas import CLAIM_REGISTER, INT, TEXT, make_schema
from claimloom.sources.tables import InputError, read_claims, read_csv, write_csv
from tests.helpers import assert_rows_equal, settings

NOTES = make_schema(number=INT, text=TEXT)


def split_size_settings(max_bytes):
    return {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.files.openCostInBytes": 1,
    }


def parse_quote_state(text):
    """Return a record's final parser state: 'quoted' if a field is unterminated, 'bad' if it is malformed."""
    transitions = {
        "start": {'"': "quoted", ",": "start", None: "plain"},
        "plain": {'"': "bad", ",": "start", None: "plain"},
        "quoted": {'"': "closed", None: "quoted"},
        "closed": {'"': "quoted", ",": "start", None: "bad"},
        "bad": {None: "bad"},
    }
    state = "start"
    for character in text:
        state = transitions[state].get(character, transitions[state][None])
    return state


def parse_records_sequentially(lines):
    start = 0
    while start < len(lines):
        end = start + 1
        while (
            state := parse_quote_state("\n".join(lines[start:end]))
        ) == "quoted" and end < len(lines):
            end += 1
        end = start + 1 if state in ("quoted", "bad") else end
        yield start + 1, "\n".join(lines[start:end])
        start = end


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_read_records_matches_sequential_parser_with_unbalanced_quotes(
    spark, tmp_path, monkeypatch, stretch
):
    rng, expected = Random(stretch), []
    for file_index, symbols in enumerate(['a,"', 'aaaa,,"', '""",', '"']):
        lines = ["".join(rng.choices(symbols, k=rng.randrange(5))) for _ in range(1500)]
        (tmp_path / f"{file_index}.csv").write_text("\n".join(lines) + "\n")
        expected += [
            (f"notes/{file_index}.csv", *record)
            for record in parse_records_sequentially(lines)
        ]
    assert sum("\n" in text for _, _, text in expected) > 500
    monkeypatch.setattr(records, "LINES_PER_STRETCH", stretch)
    with settings(spark, split_size_settings(2_000)):
        assert_rows_equal(read_records(spark, str(tmp_path), "notes"), expected)


def test_parallel_read_of_large_register_matches_single_partition_read(
    spark, awkward, tmp_path
):
    register_df = Extracts(spark, awkward)["claim_register"]
    write_csv(register_df.coalesce(1), f"{tmp_path}/register.csv")
    unsplit_df = read_csv(spark, f"{tmp_path}/register.csv", CLAIM_REGISTER)
    assert unsplit_df.rdd.getNumPartitions() == 1
    with settings(
        spark,
        {
            **split_size_settings(100_000),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        split_df = read_claims(spark, f"{tmp_path}/register.csv")
        rows_per_task = (
            split_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task.value_counts()
        )
        assert (
            len(rows_per_task) > 10 and rows_per_task.max() < 0.2 * rows_per_task.sum()
        )
        assert split_df.dtypes == unsplit_df.dtypes
        assert_rows_equal(split_df, unsplit_df)
    assert_rows_equal(unsplit_df, nullify_missing_strings(register_df))


def test_large_spreadsheet_export_preserves_special_characters(spark, tmp_path):
    texts = [
        "a\r\nb",
        "lone\r",
        '"',
        "\ufeffmark",
        "not a \uffff character",
        "\uffff,\n",
        "#",
        " \t",
        "\\",
        "\0",
    ] * 9
    with (tmp_path / "edited.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [
                ["text", "Seen\nBy", "number"],
                [],
                *((t, "", n) for n, t in enumerate(texts)),
            ]
        )
    with settings(spark, split_size_settings(400)):
        assert_rows_equal(
            read_csv(spark, f"{tmp_path}/edited.csv", NOTES), enumerate(texts)
        )


def test_large_csv_read_fails_on_malformed_value_or_header_mismatch(spark, tmp_path):
    (tmp_path / "1.csv").write_text("number,text\n" + "1,a\n" * 99 + "many,b\n")
    with settings(spark, split_size_settings(300)):
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            read_csv(spark, str(tmp_path), NOTES).collect()
        (tmp_path / "2.csv").write_text("text,number\n7,7\n")
        with pytest.raises(
            InputError, match="2.csv: the header is not that of .*1.csv"
        ):
            read_csv(spark, str(tmp_path), NOTES)
