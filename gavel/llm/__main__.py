"""Run one corpus operator over a dataset folder: ``python -m gavel.llm NAME --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from gavel.llm import queries
from gavel.session import build_session

REPORTS = (
    *(
        queries.benchmark_contamination,
        queries.license_scan,
        queries.toxicity_scores,
        queries.url_verdicts,
    ),
    *(
        queries.source_mix,
        queries.token_counts,
        queries.secret_scan,
        queries.language_model_scores,
    ),
    *(queries.near_duplicate_groups, queries.quality_verdicts),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected in ``argv`` and write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="gavel.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data", required=True, help="dataset folder, which holds <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the report, as Parquet"
        )
    args = parser.parse_args(argv)
    args.report(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
