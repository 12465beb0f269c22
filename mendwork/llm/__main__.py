"""Run one corpus job over a data folder."""

import argparse
from collections.abc import Sequence

from mendwork.llm import queries
from mendwork.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_ledger,
        queries.rule_ablations,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.simhash_groups,
        queries.passage_removals,
        queries.secret_spans,
        queries.personal_data_spans,
        queries.warc_round_trip,
        queries.source_mix,
        queries.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and either write its result to Parquet or show a preview."""
    parser = argparse.ArgumentParser(prog="mendwork.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder with the tables")
    parser.add_argument(
        "--save", help="a new folder for the result; default: show some rows"
    )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.data)
    if args.save is None:
        result.show()
    else:
        result.write.parquet(args.save)


if __name__ == "__main__":
    main()
