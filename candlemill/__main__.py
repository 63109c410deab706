"""CLI entry point: ``python -m candlemill JOB --input DIR [--output DIR] [--gate 0.6] ...``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timezone

from candlemill.models.refitting import RefitPolicy
from candlemill.plans.catalog import all_jobs
from candlemill.rules import TradingRules
from candlemill.session import build_session

_FOLDER_OPTIONS = {
    "input": "the input tables",
    "history": "the markets' history CSV files",
    "log": "the markets' log CSV files, or an earlier run's log_export",
    "output": "the job's own tables",
}
# Dataclass job parameters whose fields are exposed as individual CLI options.
_CONFIG_GROUPS = {"rules": TradingRules, "policy": RefitPolicy}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result to Parquet or show the first rows."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir", None)
    for parameter, config_cls in _CONFIG_GROUPS.items():
        if overrides := {
            name: options.pop(name) for name in asdict(config_cls()) if name in options
        }:
            options[parameter] = config_cls(**overrides)
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Run a market data job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result", dest="result_dir", help="a new folder for the result"
        )
        parameters = inspect.signature(job).parameters
        for option, help_text in _FOLDER_OPTIONS.items():
            if parameter := parameters.get(f"{option}_dir"):
                flag = f"--{option}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, dest=parameter.name, required=required, help=help_text
                )
        for parameter, config_cls in _CONFIG_GROUPS.items():
            for field, default in (
                asdict(config_cls()).items() if parameter in parameters else ()
            ):
                flag = f"--{field.replace('_', '-')}"
                arg_type = int if field == "horizon" else float
                subparser.add_argument(flag, type=arg_type, help=f"default: {default}")
        if "cutoffs" in parameters:
            help_text = "the ISO times of the refits"
            subparser.add_argument(
                "--cutoffs", nargs="+", type=datetime.fromisoformat, help=help_text
            )
        if "run_time" in parameters:
            subparser.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                default=datetime.now(timezone.utc),
                help="ISO time, UTC without an offset (default: now); repeat it to finish a run",
            )
    return parser


if __name__ == "__main__":
    main()
