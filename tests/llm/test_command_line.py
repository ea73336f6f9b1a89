"""Tests for the command-line interface of the corpus jobs."""

from revwatch.cli import execute
from revwatch.llm.__main__ import PARSER


def test_job_accepts_options_and_saves_result(spark, small_dir, tmp_path):
    options = [f"--output={tmp_path}/tokens", f"--save={tmp_path}/report", "--show=0"]
    execute(spark, PARSER.parse_args(["token_files", small_dir, *options]))
    assert list(tmp_path.glob("tokens/*.bin"))
    assert spark.read.parquet(f"{tmp_path}/report").columns[:2] == ["doc_id", "start"]
