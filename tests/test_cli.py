"""Test the command-line interface."""

from pathlib import Path

import pytest

from ledgermill import cli
from tests.books import make_invoice_line
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_describes_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_commands()) <= set(capsys.readouterr().out.split())


def test_readme_describes_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.get_commands() if f"| `{name}` |" not in readme] == []


def test_passes_options_to_job_and_saves_result(spark, books, results, tmp_path):
    books.add("invoice_lines", [make_invoice_line(1, "甲")])
    options = f"--output-dir {results.path} --voucher-no 5 --voucher-date 2026-04-30"
    cli.main(
        [
            "receivable_voucher",
            books.path,
            *options.split(),
            "--save-as",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    assert (
        collect_sorted_rows(results.read("vouchers"), "凭证编号", "制单日期")
        == [(5, "2026-04-30")] * 3
    )
