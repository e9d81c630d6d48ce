"""Tests for reading and writing CSV files, text files and datasets."""

import csv
import math
import re
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from riskloom.errors import InputError
from riskloom.functions.missing import MISSING_TOKENS
from riskloom.queries.steps import csv_scan, csv_scan_headerless
from riskloom.runtime import settings, create_small_dataframe
from riskloom.sources.csv_files import (
    read_csv,
    read_csv_with_schema,
    write_csv,
    write_described_csv,
)
from riskloom.sources.dataset import load_table, load_tables
from riskloom.sources.lines import read_lines
from riskloom.sources.records import infer_table
from tests.support import assert_tables_equal, rows


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " padded ",
        'say "x", y',
        "back\\slash\\",
        "#first",
        "two\nlines",
        "é工",
        "XNA",
        None,
    ]
    numbers = [
        0.1,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        math.inf,
        -math.inf,
        1e22,
        None,
    ]
    timestamp = datetime(2024, 9, 29, 2, 30, 0, 123456)
    df = create_small_dataframe(
        spark,
        [(text, number, 2**63 - 1, timestamp) for text, number in zip(texts, numbers)],
        "`a.text` string, number double, id long, at timestamp_ntz",
    )
    path = str(tmp_path / "out")
    with_schema_df = read_csv_with_schema(spark, path, **write_described_csv(df, path))
    for restored in (with_schema_df, read_csv(spark, path, dict(df.dtypes))):
        assert restored.dtypes == df.dtypes
        assert rows(restored) == rows(df)
    single_line_df = df.filter("`a.text` NOT LIKE 'two%'")
    assert not write_described_csv(single_line_df, str(tmp_path / "plain"))["multiline"]


def test_part_file_columns_are_matched_by_header(spark, tmp_path):
    folder = tmp_path / "a b%20"
    folder.mkdir()
    (folder / "1.csv").write_text("\ufeffID,AMT_A,AMT_B\r\n1,10,20\r\n")
    (folder / "2[x].csv").write_text("amt_b,amt_a,id\n40,30,2\n")
    (folder / "3.csv").write_text("ID,AMT_A\n3,50\n")
    (folder / "4.csv").write_text("")
    df = read_csv(spark, str(folder), positions=True)
    assert df.columns == ["ID", "AMT_A", "AMT_B", "file_pos"]
    assert rows(df) == [(1, 10, 20, 0), (2, 30, 40, 1), (3, 50, None, 2)]


@pytest.mark.parametrize("record", ["2,b,1,500", "2,b,1,", "2,b,1,,x", '2,"b\n",1,500'])
def test_extra_fields_raise_regardless_of_selected_columns(spark, tmp_path, record):
    (tmp_path / "in.csv").write_text(f'id,kind,amount\n1,"a,,,"\n{record}\n')
    types = {"id": "bigint", "kind": "string", "amount": "double"}
    with pytest.raises(InputError, match="more fields than its header: 2,"):
        read_csv(spark, str(tmp_path / "in.csv"), types).select("id").collect()


def test_parses_padded_numbers_booleans_and_multiline_fields_by_default(
    spark, tmp_path
):
    lines = ["n,flag,mixed,note", ' 10.5 ,True,True,"two\nlines, ""x"""']
    lines += [" 7,False,1, a ", '1e3,""']
    (tmp_path / "in.csv").write_text("\n".join(lines))
    assert rows(read_csv(spark, str(tmp_path / "in.csv"))) == [
        (7.0, 0, "1", " a "),
        (10.5, 1, "True", 'two\nlines, "x"'),
        (1000.0, None, None, None),
    ]


def test_headerless_csv_with_short_first_line_keeps_all_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_text('0.5\n0.1,0.9\n\n0.2,0.8\n0.3,0.7,5" nail\n')
    expected = [
        (0.1, 0.9, None),
        (0.2, 0.8, None),
        (0.3, 0.7, '5" nail'),
        (0.5, None, None),
    ]
    lines = read_lines(spark, str(tmp_path / "in.csv"))
    assert rows(infer_table(lines, header=False).records.drop("file_pos")) == expected
    assert rows(read_csv(spark, str(tmp_path / "in.csv"), header=False)) == expected


def test_schema_inference_ignores_missing_tokens(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        'ID,RATE,KIND,EMPTY,STATUS\n1,NA,XNA,,0\n"N/A",2.5,7,null,1\n3,-inf\n4,1\n'
    )
    df = read_csv(spark, str(path), {"status": "string"})
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
    ]
    assert rows(df) == [
        (None, 2.5, "7", None, "1"),
        (1, None, "XNA", None, "0"),
        (3, -math.inf, None, None, None),
        (4, 1.0, None, None, None),
    ]


def test_integer_columns_accept_trailing_decimal_zero(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id\n10\n20.0\n")
    assert rows(read_csv(spark, str(tmp_path / "in.csv"), {"id": "bigint"})) == [
        (10,),
        (20,),
    ]


@pytest.mark.parametrize("value", ["seven", "7.5"])
def test_declared_type_mismatch_raises(spark, tmp_path, value):
    (tmp_path / "in.csv").write_text(f"id\n1\n{value}\n")
    with pytest.raises(
        PySparkException, match=f"id must be bigint, but holds: {value}"
    ):
        read_csv(spark, str(tmp_path / "in.csv"), {"id": "bigint"}).collect()


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path):
    lines = [
        f"{(n * 7919) % 1000},{'x' * (n % 40)}" if n % 97 else "" for n in range(3000)
    ]
    (tmp_path / "part-0").write_text("\n".join(lines[:700]) + "\n")
    (tmp_path / "part-1").write_text("\n".join(lines[700:]) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        assert rows(read_lines(spark, str(tmp_path))) == list(enumerate(lines))
        records = read_csv(spark, str(tmp_path), header=False, positions=True)
    first_fields = [int(line.partition(",")[0]) for line in lines if line]
    assert rows(records.select("file_pos", "_c0")) == list(enumerate(first_fields))


@pytest.mark.parametrize(
    ("query", "table", "header"),
    [(csv_scan, "bureau_csv", True), (csv_scan_headerless, "prediction_lines", False)],
)
def test_csv_scan_matches_python_csv_reader(spark, regular_dir, query, table, header):
    raw_rows = pq.read_table(f"{regular_dir}/{table}.parquet").to_pylist()
    lines = sorted((row["file_pos"], row["line"]) for row in raw_rows if row["line"])
    first_line = lines[0][1]
    num_columns = first_line.count(",") + 1
    result = query(spark, regular_dir)
    converters = [
        {"bigint": int, "double": float}.get(dtype, str)
        for _, dtype in result.dtypes[1:]
    ]
    expected = []
    for position, line in lines:
        fields = next(csv.reader([line]))
        if len(fields) <= num_columns and not (header and line == first_line):
            values = [
                None if f in MISSING_TOKENS else cast(f)
                for f, cast in zip(fields, converters)
            ]
            expected.append((position, *values, *[None] * (num_columns - len(fields))))
    assert float in converters
    assert rows(result) == expected


def test_schema_inference_without_records(spark):
    def infer_from_lines(*lines):
        return infer_table(
            create_small_dataframe(
                spark, enumerate(lines), "file_pos long, line string"
            )
        )

    assert infer_from_lines("").columns == []
    header_only = infer_from_lines("", "a,A,")
    assert [column.inferred_type for column in header_only.columns] == ["double"] * 3
    assert header_only.records.columns == ["file_pos", "a", "A~2", "_unnamed"]
    with pytest.raises(InputError, match="broken quoting"):
        infer_from_lines('a,"b')


def test_missing_file_pos_is_derived_from_row_order(spark, tiny_dir, tmp_path):
    source = pq.read_table(f"{tiny_dir}/application_test.parquet").drop_columns(
        "file_pos"
    )
    pq.write_table(source, tmp_path / "application_test.parquet", row_group_size=7)
    loaded = load_table(spark, str(tmp_path), "application_test")
    ids = source["sk_id_curr"].to_pylist()
    assert rows(loaded.select("file_pos", "sk_id_curr")) == list(enumerate(ids))
    assert_tables_equal(loaded.drop("file_pos"), source)


def test_loads_part_files_from_folder_without_extension(spark, tiny_dir, tmp_path):
    reports = load_table(spark, tiny_dir, "bureau_balance")
    reports.write.parquet(str(tmp_path / "parquet" / "bureau_balance"))
    write_csv(reports, str(tmp_path / "csv" / "bureau_balance"))
    for fmt in ("parquet", "csv"):
        assert_tables_equal(
            load_table(spark, str(tmp_path / fmt), "bureau_balance"), reports
        )


def test_errors_list_missing_tables_and_columns(spark, tiny_dir, tmp_path):
    shutil.copy(f"{tiny_dir}/bureau_balance.parquet", tmp_path / "bureau.parquet")
    with pytest.raises(
        InputError, match="application_train, application_test, bureau_balance"
    ):
        load_tables(spark, str(tmp_path))
    with pytest.raises(
        InputError, match=re.escape("bureau lacks required columns: sk_id_curr,")
    ):
        load_table(spark, str(tmp_path), "bureau")
