"""Tests for CSV ingestion. The malformed records are synthetic, written to trigger each error case."""

import csv
import subprocess
import sys
from pathlib import Path

import pytest

from riskloom.jobs.ingest import stage_raw_tables
from riskloom.plans.features import application_csv_load
from riskloom.sources.schemas import RAW_SCHEMAS
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.tables import read_table
from tests.support import data_dir, collect_sorted_tuples

CSV_SCHEMA = "id bigint, amount double, note string"

EDGE_CASE_STRINGS = [
    *(
        " padded ",
        "\ttab",
        " ",
        "007",
        "xna",
        " XNA",
        "null",
        "#comment",
        "Mühle 😀",
        "\ufeffmark",
        "long" * 20_000,
    ),
    *(
        "a,b",
        ",",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        '",',
        "back\\slash",
        "ends\\",
        '\\"',
        "\\,",
        "nul\x00",
        "\u2028",
    ),
]
LINE_BREAKS = [
    "two\nlines",
    "windows\r\nbreak",
    "lone\rreturn",
    "\n",
    "\n\nblank lines\n\n",
    'quote"\n"break',
]


def deliver(folder, table_names):
    folder.mkdir(exist_ok=True)
    for name in table_names:
        columns = RAW_SCHEMAS[name.lower()].names
        (folder / f"{name}.csv").write_text(
            f"{','.join(columns).upper()}\n{','.join('1' for _ in columns)}\n"
        )


def test_staging_reuses_complete_tables_and_rewrites_partial_ones(spark, tmp_path):
    staging_dir = tmp_path / "staging"
    complete_df = create_local_df(spark, [(7, -1, "C")], RAW_SCHEMAS["bureau_balance"])
    complete_df.write.parquet(str(staging_dir / "bureau_balance.parquet"))
    (staging_dir / "bureau.parquet").mkdir()
    (staging_dir / "bureau.parquet" / "part-0.parquet").write_text("cut off")

    deliver(tmp_path / "raw", set(RAW_SCHEMAS) - {"bureau_balance", "pos_cash_balance"})
    with pytest.raises(FileNotFoundError, match=r": pos_cash_balance\.$"):
        stage_raw_tables(spark, str(tmp_path / "raw"), str(staging_dir))

    (tmp_path / "raw" / "POS_CASH_balance.csv").write_text("CLIENT,SK_DPD\n1,1\n")
    with pytest.raises(ValueError, match="lacks the columns sk_id_curr"):
        stage_raw_tables(spark, str(tmp_path / "raw"), str(staging_dir))

    deliver(tmp_path / "raw", ["POS_CASH_balance"])
    for raw_dir in ("raw", "nothing delivered"):
        staged_tables = stage_raw_tables(
            spark, str(tmp_path / raw_dir), str(staging_dir)
        )
        assert collect_sorted_tuples(staged_tables["bureau_balance"]) == [(7, -1, "C")]
        assert collect_sorted_tuples(
            staged_tables["bureau"], "sk_id_curr", "credit_active"
        ) == [(1, "1")]


def test_parsing_matches_python_csv_module(spark, tmp_path):
    casts = [
        {"bigint": int, "double": float, "string": str}[f.dataType.simpleString()]
        for f in RAW_SCHEMAS["application_test"]
    ]
    lines_df = read_table(spark, data_dir("sf0.1"), "application_csv").filter(
        "line_no > 1"
    )
    valid_rows, bad_lines = [], []
    for line_id, file_name, line_no, text in collect_sorted_tuples(lines_df):
        try:
            fields = zip(casts, next(csv.reader([text], strict=True)), strict=True)
            record = [
                None if field in ("", "XNA") else cast(field) for cast, field in fields
            ]
        except (ValueError, csv.Error):
            record = [None]
        if record[0] is None:
            bad_lines.append((file_name, line_no))
        else:
            valid_rows.append((line_id, *record))

    assert (
        collect_sorted_tuples(
            application_csv_load(spark, data_dir("sf0.1"), str(tmp_path))
        )
        == valid_rows
    )
    assert (
        collect_sorted_tuples(
            read_table(spark, str(tmp_path), "bad_lines"), "file_name", "line_no"
        )
        == sorted(bad_lines)
        != []
    )


def test_tasks_from_directly_imported_reader_unpickle_without_package(tmp_path):
    pickle_script = (
        "import sys; from pyspark import cloudpickle; from riskloom.sources import csv_records; "
        "cloudpickle.dump(csv_records._rejoin, sys.stdout.buffer)"
    )
    pickled_task = subprocess.check_output(
        [sys.executable, "-c", pickle_script], cwd=Path(__file__).parents[1]
    )
    unpickle_script = "import pickle, sys; sys.modules['riskloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )
