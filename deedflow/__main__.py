"""CLI entry point: ``python -m deedflow settings.yml [--ingest] [--market] [--model] [--report]``."""

import argparse
import logging
from collections.abc import Sequence

from deedflow.errors import MissingTableError
from deedflow.runner import STAGES, run
from deedflow.session import get_session
from deedflow.settings import Settings


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="deedflow", description="Run the chosen stages, or all if none is chosen."
    )
    parser.add_argument("settings", help="a YAML file like settings.example.yml")
    for stage in STAGES:
        parser.add_argument(
            f"--{stage}",
            dest="stages",
            action="append_const",
            const=stage,
            help="run this stage",
        )
    args = parser.parse_args(argv)
    settings = Settings.from_yaml(args.settings)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("deedflow").setLevel(logging.INFO)
    try:
        run(get_session(), settings, args.stages or STAGES)
    except MissingTableError as error:
        parser.exit(1, f"deedflow: {error}\n")


if __name__ == "__main__":
    main()
