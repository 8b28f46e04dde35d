"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.datasets import as_table
from vecgroups import cli

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def vector_file(tmp_path):
    path = tmp_path / "input.csv"
    path.write_text("a,1;2\nb,2;1\nc,3;3\nd,0;8\n")
    return str(path)


def test_writer_job_receives_output_dir_and_options(vector_file, tmp_path, capsys):
    cli.main(
        [
            "full_analysis_run",
            vector_file,
            f"{tmp_path}/out",
            "--analyses",
            "exact",
            "sketch_high",
        ]
    )
    (row,) = pq.read_table(tmp_path / "out" / "report").to_pylist()
    assert (row["exact_20"], row["sketch_low"], row["sketch_high"]) == (3, None, 0)
    assert "exact_410" in capsys.readouterr().out


def test_cli_saves_result_of_non_writer_job(vector_file, tmp_path):
    cli.main(
        [
            "sketch_low_counts",
            vector_file,
            f"{tmp_path}/out",
            "--tau",
            "0",
            "--epsilons",
            "0.001",
            "0.5",
        ]
    )
    counts = pq.read_table(tmp_path / "out" / "result").to_pylist()
    assert {row["width"]: row["n_triples"] for row in counts} == {2719: 1, 6: 4}


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert name in capsys.readouterr().out
