"""Copy a small dataset and inject as many edge cases as its key constraints allow.

All replacement values and malformed lines are synthetic test data.
"""

from __future__ import annotations

import math
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.tables import (
    BUREAU_CSV,
    INPUT_TABLES,
    MODEL_TERMS,
    PREDICTION_LINES,
    LIBSVM_TABLES,
    TEST,
    TRAIN,
)

SKEWED_APPLICANT_ID = 100007

NON_NULL_COLUMNS = {
    "sk_id_bureau",
    "sk_id_prev",
    "target",
    "file_pos",
    "months_balance",
    "received_at",
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "NA",
    "Closed ",
    "closed",
    "C",
    "a.b`c",
    'say "x", y',
    "\\",
    "#1",
]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS += ["two\nlines", "Café", "Café", "Ａ", "\U0001f600"]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    0.0,
    -0.0,
    -1.0,
    0.5,
    0.0078125,
    -(2.0**-30),
    1234.75,
    2.0**40,
]
INFINITIES = [math.inf, -math.inf]
EDGE_CASE_LONGS = [None, 0, -1, 99999]

# Synthetic lines that are deliberately malformed or borderline.
MALFORMED_CSV_LINES = [
    '9001,100001,Active,"never closed,1,1,1,1,1,1,,x',
    '9002,100001,Act"ive,Card,1,1,1,1,1,1,,x',
    '9003,100001,"Active"x,Card,1,1,1,1,1,1,,x',
    '9004,100001,"","NA",+5,.5,5.,1e3,-1E-2,"7",,"a ""b"", c\\"',
    "9005,100001,Active,Card,9223372036854775808,1,1,1,1,1,,",
    "9006,100001,Active,Card, 1,1,1,1,1,1,,",
    "9007,100001,Active,Card,1,1d,1,1,1,1,,",
    "9008,100001,Active,Card,1,Infinity,1,1,1,1,,",
    "9009,NULL,Active,Card,1,1,1,1,1,1,,",
    "x,,Active,Card,1,1,1,1,1,1,,",
    "9010,100001, Active ,XNA,1,1,0,5,1,1,,",
    "9010,777,Closed,XNA,1,1,0,5,1,1,,",
    "9011,100001",
    ",,,,,,,,,,,",
    ",,,,,,,,,,,,",
    " ",
    "",
    "SK_ID_BUREAU,OTHER",
    '9012,100001,Active,Card,1,1,1,1,1,1,,"' + 'long "" remark, ' * 5000 + '"',
]
MALFORMED_PREDICTION_LINES = [
    " 0.25 , .75 ",
    "0.5",
    ",",
    " ",
    "a,b",
    "1d,0f",
    "-1,2,3",
    "inf,0x1",
    "",
]
MALFORMED_LIBSVM_LINES = [
    "",
    " \r",
    "1 \r ",
    " 1",
    "1  0:inf",
    "007 0:-inf 009:0.000000",
]
MALFORMED_LIBSVM_LINES += [
    "0 2:inf 2:inf",
    "1234567890 1:inf",
    "0 1234567890:inf",
    "1:1.00000",
]
MALFORMED_LIBSVM_LINES += ["3:inf 1:inf", "0 1:inf\n"]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy every table from ``source_dir`` to ``target_dir``, injecting edge cases.

    About a third of the rows in each history table get the same key to simulate data skew.
    """
    rng = random.Random(7)
    for name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            _inject_edge_cases(row, name, table.schema, rng)
            for row in table.to_pylist()
        ]
        if "received_at" in table.column_names:
            rows += (
                rng.sample(rows, 40)
                + [rows[0] | _get_skewed_key_override(rows[0])] * 150
            )
        if name == TEST:
            rows[0]["sk_id_curr"] = SKEWED_APPLICANT_ID
            rows[1]["sk_id_curr"] = -3
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    malformed_lines = {
        BUREAU_CSV: MALFORMED_CSV_LINES,
        PREDICTION_LINES: MALFORMED_PREDICTION_LINES,
    }
    malformed_lines |= dict.fromkeys(LIBSVM_TABLES, MALFORMED_LIBSVM_LINES)
    shutil.copyfile(
        source_dir / f"{MODEL_TERMS}.parquet", target_dir / f"{MODEL_TERMS}.parquet"
    )
    for name, lines in malformed_lines.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        malformed_rows = [
            {"file_pos": 2**60 + i, "line": line} for i, line in enumerate(lines)
        ]
        rows = malformed_rows + table.to_pylist()
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _get_skewed_key_override(row: dict) -> dict:
    return {"sk_id_curr": SKEWED_APPLICANT_ID} if "sk_id_curr" in row else {}


def _inject_edge_cases(
    row: dict, table_name: str, schema: pa.Schema, rng: random.Random
) -> dict:
    for field in schema:
        if (
            field.name in NON_NULL_COLUMNS
            or field.name == "sk_id_curr"
            or rng.random() > 0.15
        ):
            continue
        if field.type == pa.string():
            row[field.name] = rng.choice(EDGE_CASE_STRINGS)
        elif field.type == pa.float64():
            use_infinity = field.name.startswith("amt_") and rng.random() < 0.05
            row[field.name] = rng.choice(
                INFINITIES if use_infinity else EDGE_CASE_DOUBLES
            )
        else:
            row[field.name] = rng.choice(EDGE_CASE_LONGS)
    if table_name not in (TRAIN, TEST) and rng.random() < 1 / 3:
        row |= _get_skewed_key_override(row)
    if "received_at" in row and "sk_id_curr" in row and rng.random() < 0.1:
        row["sk_id_curr"] = None
    return row
