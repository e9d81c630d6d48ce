"""The main job and the submission, from input files to output files."""

import csv
import math
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.cli import main
from riskloom.errors import InputError
from riskloom.jobs.export import export_features, build_matrix_from_folder
from riskloom.jobs.layouts import (
    load_encoder,
    publish_vocabularies,
    read_layout,
    write_layout,
)
from riskloom.jobs.submission import publish_submission
from riskloom.operators.encoding import OneHotEncoder
from riskloom.queries import sql
from riskloom.queries.inputs import load_applications
from riskloom.queries.matrix import credit_features_export
from riskloom.sources.dataset import load_table
from riskloom.sources.versions import VersionedFolder
from riskloom.tables import INPUT_TABLES
from tests.support import (
    assert_tables_equal,
    rows,
    run_duckdb_query,
    read_part_file_lines,
)


def copy_tables(source: str, target: Path, **changes) -> str:
    """The input tables in a new folder, with the named ones passed through a function."""
    target.mkdir()
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            changes.get(name, lambda same: same)(table), target / f"{name}.parquet"
        )
    return str(target)


def test_files_maps_and_a_rerun_with_another_threshold(spark, tiny_dir, tmp_path):
    output = str(tmp_path / "out")
    assert main(["export", "--input", tiny_dir, "--output", output]) == 0
    first = Path(VersionedFolder(spark, output).current())
    written = export_features(spark, tiny_dir, output, missing_threshold=0.3).orderBy(
        "row_pos"
    )
    folder = Path(VersionedFolder(spark, output).current())

    for split in ("train", "test"):
        expected = written.filter(written["split"] == split)
        assert read_part_file_lines(folder / split) == [
            row.line for row in expected.collect()
        ]
        row_map = spark.read.parquet(str(folder / f"{split}_rows"))
        assert_tables_equal(row_map, expected.select("row_pos", "sk_id_curr"))
    before, after = (
        dict(rows(spark.read.parquet(str(f / "features")))) for f in (first, folder)
    )
    assert list(after) == list(range(len(after)))
    assert set(after.values()) < set(before.values())
    assert not {"sk_id_curr", "target", "file_pos"} & set(before.values())


@pytest.mark.parametrize("name", ["application_train", "application_test", "bureau"])
def test_a_repeated_or_missing_row_id_stops_the_job(spark, tiny_dir, tmp_path, name):
    def repeat_id(table):
        return pa.concat_tables([table, table.slice(0, 1)])

    def lose_id(table):
        return table.set_column(
            0, table.field(0), pa.array([None, *table[0].to_pylist()[1:]])
        )

    for fault, complaint in ((repeat_id, "occurs in 2"), (lose_id, "is missing in 1")):
        folder = copy_tables(tiny_dir, tmp_path / fault.__name__, **{name: fault})
        with pytest.raises(InputError, match=f"{complaint} .* of {name}"):
            export_features(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_empty_histories_leave_just_the_application_features(spark, tiny_dir, tmp_path):
    emptied = dict.fromkeys(INPUT_TABLES[2:], lambda table: table.slice(0, 0))
    matrix = build_matrix_from_folder(
        spark, copy_tables(tiny_dir, tmp_path / "in", **emptied)
    )
    assert set(matrix.layout.kept_blocks) == {"application"}
    assert matrix.table.frame.count() == load_applications(spark, tiny_dir).count()


def test_a_saved_layout_traces_each_feature_to_its_block(spark, tiny_dir, tmp_path):
    matrix = build_matrix_from_folder(spark, tiny_dir)
    write_layout(spark, matrix.layout, str(tmp_path))
    layout = read_layout(spark, str(tmp_path))
    assert layout == matrix.layout
    readable = dict(zip(matrix.table.names, layout.prefixed_names, strict=True))
    assert (readable["sk_dpd_x"], readable["sk_dpd_y"]) == ("pos_sk_dpd", "card_sk_dpd")
    assert readable["amt_payment"] == "payments_min_amt_payment"


def test_saved_vocabularies_load_as_the_fitted_encoders(spark, awkward_dir, tmp_path):
    sources = {
        n: load_table(spark, awkward_dir, n) for n in ("bureau", "application_test")
    }
    publish_vocabularies(spark, sources, str(tmp_path))
    for name, table in sources.items():
        assert (
            load_encoder(spark, str(tmp_path), name).names
            == OneHotEncoder.fit(table).names
        )


@pytest.fixture
def applications(tmp_path):
    path = tmp_path / "test.csv"
    path.write_text("SK_ID_CURR\n30\n10\n20\n")
    return str(path)


def test_scores_are_published_in_file_order_under_the_run_time(
    spark, applications, tmp_path
):
    (tmp_path / "scores.csv").write_text("0.9,0.1\n\n0.2, 8e-1\n0.5,\n")
    arguments = (applications, str(tmp_path / "scores.csv"), str(tmp_path / "out"))
    run_time = datetime(2025, 3, 4, 5, 6)
    published = publish_submission(spark, *arguments, run_time)
    assert published.path == str(tmp_path / "out" / "04_03_25_05_06.csv")
    header, *lines = read_part_file_lines(published.path)
    assert header == "SK_ID_CURR,TARGET"
    assert [line for line in lines if line != header] == ["30,0.1", "10,0.8", "20,"]
    with pytest.raises(FileExistsError):
        publish_submission(spark, *arguments, run_time)


@pytest.mark.parametrize("n_scores", [0, 2, 4])
def test_nothing_is_published_if_the_counts_differ(
    spark, applications, tmp_path, caplog, n_scores
):
    scores = tmp_path / "scores.csv"
    output = str(tmp_path / "out")
    scores.write_text("0.5,0.5\n" * n_scores)
    result = publish_submission(spark, applications, str(scores), output)
    assert (result.path, result.pairs.count()) == (None, max(3, n_scores))
    assert f"3 applicants but {n_scores} predictions" in caplog.text
    paths = [
        "--applications",
        applications,
        "--predictions",
        str(scores),
        "--output",
        output,
    ]
    assert main(["submit", *paths]) == 1
    assert not Path(output).exists()


def test_a_named_query_runs_from_the_command_line(spark, tiny_dir, tmp_path, capsys):
    shutil.copy(f"{tiny_dir}/bureau.parquet", tmp_path)
    paths = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    assert main(["query", "bureau_loan_mix", *paths]) == 0
    written = spark.read.parquet(capsys.readouterr().out.strip())
    assert_tables_equal(
        written, run_duckdb_query(sql.load_statement("bureau_loan_mix"), tiny_dir)
    )
    assert main(["query", "payments_rollup", *paths]) == 1
