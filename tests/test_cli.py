import json

import pytest

from postlens.cli import discover_jobs, build_parser, main
from tests.support.rows import list_part_files, collect_sorted_rows


def test_every_job_has_docstring_and_appears_in_help():
    help_text = build_parser().format_help()
    assert all(
        job.__doc__ and name in help_text for name, job in discover_jobs().items()
    )


def test_job_parameters_are_exposed_as_cli_options(spark, awkward_dir, tmp_path):
    main(["top_hashtags", awkward_dir, "--k", "2", "--result", str(tmp_path / "top")])
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "top")), "rank")
    ) == {(1,), (2,)}

    run_time = "2025-01-02T03:04:05+01:00"
    main(
        [
            "dataset_summaries",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--run-time",
            run_time,
        ]
    )
    (summary_file,) = list_part_files(tmp_path / "dataset_summaries/dataset_id=8")
    assert json.loads(summary_file.read_text())["date"] == "2025-01-02T02:04:05Z"


def test_job_that_writes_files_requires_output_dir(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["hashtag_counts", awkward_dir])
    assert "--output-dir" in capsys.readouterr().err
