"""Command-line interface exposing each public function in `ledgermill.plans` as a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

import ledgermill
from ledgermill.plans import (
    archives,
    closing,
    desk,
    intake_audits,
    ledgers,
    line_audits,
    matching,
    party_links,
    predictions,
    reports,
    sheets,
    streams,
    vouchers,
)
from ledgermill.session import build_session

PLAN_MODULES = (
    closing,
    sheets,
    ledgers,
    vouchers,
    matching,
    archives,
    party_links,
    intake_audits,
    line_audits,
    reports,
    predictions,
    streams,
    desk,
)

# Help text by parameter name. A name has the same meaning in every plan.
PARAMETER_HELP = {
    "data_dir": "the folder of input tables",
    "output_dir": "the result folder to publish in; by default a fresh one in the shared folder",
    "archive_dir": "a data or result folder that holds the archives",
    "files_dir": "a folder of files to read in place of the data folder's table of files",
    "results_dir": "the result folder of an earlier job",
    "model_dir": "the result folder in which the model was trained",
    "destination": "the folder to save the files in; existing ones are never overwritten",
    "interval": "keep running and look for arrivals this often, such as '1 minute'",
    "year": "close only this year",
    "acct_year": "the year that the workbooks' months lie in",
    "month": "close only this month, 1 to 12",
    "strict_colours": "take only yellow and green for marks, not red or magenta",
    "voucher_no": "the number of every voucher written",
    "voucher_date": "the date of every voucher written, as YYYY-MM-DD",
    "hold_out_from": "the first day not to learn from, as YYYY-MM-DD",
    "first_month": "a day in the first month to forecast, as YYYY-MM-DD",
    "lowest_score": "the least chance, from 0 to 1, at which a line is listed",
    "count": "how many customers to list per company and year",
    "per_thousand": "the least share of lines at which a party is listed",
    "party_kind": "which archive is meant",
    "party_code": "the entry's code, with any leading zeros",
    "full_name": "the entry's full name",
    "short_name": "the entry's short name",
    "parent_name": "the full name of a customer's head company",
    "term": "the text to look for",
    "table": "the table's name",
    "where": "a SQL condition on the table's columns",
    "location": "where the table lies, as `result_tables` lists it",
    "source_id": "the id of the upload or workbook",
    "company_id": "the company's id",
    "acct_month": "a day in the accounting month, as YYYY-MM-DD",
}


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries and jobs, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and inspect.getmodule(plan) is module
        and name[0] != "_"
    }


def requires_only_data_dir(plan: Callable[..., DataFrame]) -> bool:
    """Return whether `spark` and `data_dir` are the plan's only required parameters."""
    parameters = inspect.signature(plan).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan, deriving arguments from its signature."""
    parser = argparse.ArgumentParser(
        prog="python -m ledgermill", description=ledgermill.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, plan in get_commands().items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(plan=plan)
        for parameter in list(inspect.signature(plan).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save-as", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save its result or show the first rows."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    plan = options.pop("plan")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgermill").setLevel(logging.INFO)
    try:
        result = plan(build_session(), **options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{plan.__name__}: {error}\n")
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(truncate=False)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if get_origin(param_type) is Literal:
        kwargs = {"choices": get_args(param_type)}
    elif param_type is bool:
        kwargs = {"action": "store_true"}
    else:
        param_type = next(iter(get_args(param_type)), param_type)
        kwargs = {"type": date.fromisoformat if param_type is date else param_type}
    kwargs["help"] = PARAMETER_HELP[parameter.name]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=parameter.default, **kwargs)
