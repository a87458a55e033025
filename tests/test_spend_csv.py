"""Tests for parsing spend CSV exports. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from seatledger.operators import csv_records
from seatledger.operators.csv_records import split_records_chunked, split_records
from seatledger.operators.relational import create_local_table
from seatledger.staging import spend_csv
from tests.rows import day, make_landing_df, collect_by_key

HEADER = "Date,Campaign,Spend,Impressions,Clicks\n"
PARAMETRIZE_CHUNK_SIZE = pytest.mark.parametrize(
    "chunk_size", [spend_csv.CHUNK_SIZE, 20]
)


def records(spark, files: dict[str, str], chunk_size: int = spend_csv.CHUNK_SIZE):
    rows = [
        {"file_path": f"spend/meta/{name}", "file_version": 1, "content": text}
        for name, text in files.items()
    ]
    return spend_csv.read_records(
        make_landing_df(spark, "spend_files", rows * 2), chunk_size
    )


@pytest.mark.parametrize("chunk_chars", [1, 9])
def test_chunked_split_matches_unchunked_split_for_any_quoting(spark, chunk_chars):
    rng = random.Random(chunk_chars)
    texts = (
        "".join(
            rng.choices(['"', '"', ",", "\n", "\r", "end", "🙂"], k=rng.randrange(60))
        )
        for _ in range(500)
    )
    files = create_local_table(spark, enumerate(texts), "file int, text string")
    unchunked = files.selectExpr("file", f"posexplode({split_records('text')})")
    assert sorted(
        split_records_chunked(files, ["file"], "text", chunk_chars).collect()
    ) == sorted(unchunked.collect())


def test_large_file_with_quoted_line_breaks_is_split_across_tasks(spark, monkeypatch):
    materialized = []
    original_materialize = csv_records.materialize
    monkeypatch.setattr(
        csv_records,
        "materialize",
        lambda *args: materialized.append(original_materialize(*args))
        or materialized[0],
    )
    rng = random.Random(6)
    names = [
        f'{rng.randbytes(60).hex()}\n2026-01-01,""{record_no}"",\r\nx'
        for record_no in range(1, 40_001)
    ]
    text = HEADER + "".join(
        f'2026-01-01,"{name}",1,1,{record_no}\r\n'
        for record_no, name in enumerate(names, 1)
    )
    parsed_df = spend_csv.filter_campaign_rows(
        records(spark, {"large.csv": text}, chunk_size=100_000)
    )
    expected = {
        record_no: (name.replace('""', '"'), record_no)
        for record_no, name in enumerate(names, 1)
    }
    assert collect_by_key(parsed_df, "record_no", "campaign_name clicks") == expected
    assert len(materialized[0].inputFiles()) > 1


@PARAMETRIZE_CHUNK_SIZE
def test_csv_module_output_round_trips_for_any_layout(spark, chunk_size):
    rng = random.Random(5)
    files, expected = {}, {}
    for file_no in range(60):
        header = {
            field: rng.choice(aliases).title()
            for field, aliases in spend_csv.HEADER_ALIASES.items()
        }
        fields = rng.sample([*header, "extra"], 6)
        buffer = io.StringIO()
        dialect = {
            "lineterminator": rng.choice(["\n", "\r\n"]),
            "quoting": rng.choice([csv.QUOTE_ALL, 0]),
        }
        writer = csv.DictWriter(buffer, fields, **dialect)
        writer.writerow(header)
        for record_no in range(1, rng.randint(1, 8)):
            name = (
                "é"
                + "".join(rng.choices(["a", " ", ",", '"', '""', "\n", "\r\n"], k=4))
                + "!"
            )
            row = {
                "report_date": "1/2/2026",
                "campaign_name": f" {name}\t",
                "spend": "$1,234.50",
                "clicks": record_no,
            }
            writer.writerow({**row, "extra": name})
            buffer.write(rng.choice(["", "\n"]))
            expected[f"spend/meta/{file_no}.csv", record_no] = (
                day("2026-01-02"),
                name,
                1234.5,
                0,
                record_no,
            )
        files[f"{file_no}.csv"] = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    parsed_df = spend_csv.filter_campaign_rows(records(spark, files, chunk_size))
    assert (
        collect_by_key(
            parsed_df,
            "file_path record_no",
            "report_date campaign_name spend impressions clicks",
        )
        == expected
    )


def test_parses_number_and_date_formats(spark):
    number_cases = {
        "USD 5": (5, 5),
        "-.5": (-0.5, 0),
        "-1,200.9": (-1200.9, -1200),
        "n/a": (0, 0),
        "-": (0, 0),
        "": (0, 0),
    }
    number_cases |= dict.fromkeys(
        ["12,5", "1.204,50", "(12.00)", "()", "5.", "1-2"], (None, None)
    )
    date_cases = dict.fromkeys(
        ["2026-9-05", "09/5/2026", "2026/9/5"], day("2026-09-05")
    )
    date_cases |= dict.fromkeys(
        ["25/09/2026", "2026-02-30", "9/5/26", "2026-9/5", "2026-09-05 10:00", ""]
    )
    files = {
        "n.csv": HEADER
        + "".join(f'2026-01-01,n,"{cell}",0,"{cell}"\n' for cell in number_cases),
        "d.csv": HEADER + "".join(f"{cell},d\n" for cell in date_cases),
    }
    parsed_df = records(spark, files)
    assert (
        collect_by_key(
            parsed_df.filter("campaign_name = 'n'"), "spend_cell", "spend clicks"
        )
        == number_cases
    )
    assert (
        collect_by_key(
            parsed_df.filter("campaign_name = 'd'"), "report_date_cell", "report_date"
        )
        == date_cases
    )


def test_parses_long_cells_and_unescaped_quotes(spark):
    long_name = 'a""b,\n' * 50_000
    text = f'{HEADER}2026-01-01,5" nib,1,1,1\n2026-01-01,"{long_name}z",2,2,2'
    assert collect_by_key(
        spend_csv.filter_campaign_rows(records(spark, {"a.csv": text})),
        "spend",
        "campaign_name",
    ) == {
        1.0: '5" nib',
        2.0: long_name.replace('""', '"') + "z",
    }


@PARAMETRIZE_CHUNK_SIZE
def test_validation_error_rejects_only_the_affected_file(spark, chunk_size):
    files = {
        "good.CSV": f"{HEADER}Total,,(all)\n2026-01-01,a,1,1,1\n1/1/2026,a,2,2,2\n2026-01-01,A,3,3,3\n",
        "bad.csv": f"{HEADER}2026-01-01,a,1,1,1\n\n2026-01-01,b,1, (2) ,(3)\nsoon,c,1,1,1\n",
        "last header wins.csv": "clicks,date,campaign,spend,impressions,link clicks\n(1),2026-01-01,a,1,1,1",
        "header only.csv": HEADER,
        "short.csv": "Date,Campaign\n2026-01-01,a\n",
        "empty.csv": "",
        "blank.csv": "\ufeff" + "\r\n" * 30,
        "notes.txt": HEADER,
    }
    validation_df = spend_csv.file_verdicts(records(spark, files, chunk_size))
    validation_df = validation_df.selectExpr("*", "substr(file_path, 12) AS name")
    columns = "status bad_record_no bad_field bad_cell rows_loaded rows_skipped key_collisions"
    assert collect_by_key(validation_df, "name", columns) == {
        "good.CSV": ("accepted", None, None, None, 3, 1, 1),
        "bad.csv": ("bad_value", 2, "impressions", "(2)", 0, 0, 0),
        "last header wins.csv": ("accepted", None, None, None, 1, 0, 0),
        "header only.csv": ("accepted", None, None, None, 0, 0, 0),
        "short.csv": ("missing_columns", None, None, None, 0, 0, 0),
        "blank.csv": ("missing_columns", None, None, None, 0, 0, 0),
        "empty.csv": ("missing_columns", None, None, None, 0, 0, 0),
    }
