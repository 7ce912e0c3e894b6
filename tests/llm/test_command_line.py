"""Test the command-line interface for the corpus plans."""

import pytest

from tests.support import data_dir
from tillflow.llm.__main__ import main


def test_runs_plan_and_writes_output(spark, tmp_path):
    main(
        [
            "license_mentions",
            "--data",
            data_dir("sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").filter("labels != ''").count() > 0


def test_help_lists_plans_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert (
        "near_copy_groups" in (help_text := capsys.readouterr().out)
        and "90%" in help_text
    )
