import pandas as pd
import pytest

from staycourse import __main__ as command_line
from tests.helpers import SMALL_DATA_DIR


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master, settings: spark)


def test_prints_result_or_writes_parquet(tmp_path, capsys):
    assert command_line.main(["outcome_distribution", SMALL_DATA_DIR]) == 0
    assert "Graduate" in capsys.readouterr().out
    command_line.main(
        ["outcome_distribution", SMALL_DATA_DIR, "--result", str(tmp_path / "result")]
    )
    assert len(pd.read_parquet(tmp_path / "result")) == 3


def test_failed_study_returns_nonzero_exit_code(tmp_path):
    argv = [
        "run_full_study",
        SMALL_DATA_DIR,
        "--output-dir",
        str(tmp_path),
        "--validate-only",
    ]
    assert command_line.main(argv) == 1


def test_lists_jobs_in_help_and_rejects_unsupported_options(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "stream_latest_risk" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        command_line.main(["outcome_distribution", SMALL_DATA_DIR, "--validate-only"])
    assert "does not take --validate-only" in capsys.readouterr().err
