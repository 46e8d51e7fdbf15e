"""Run one corpus query over a folder of tables and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from claimloom.llm import queries
from claimloom.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_main_texts,
        queries.quality_rule_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.near_duplicate_components,
        queries.repeated_passage_removal,
        queries.periodic_run_summaries,
        queries.benchmark_contamination,
        queries.personal_data_spans,
        queries.document_token_counts,
        queries.token_round_trips,
        queries.packed_sequences,
        queries.whitened_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``. Existing output is never overwritten."""
    parser = ArgumentParser(prog="claimloom.llm", description=__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds the tables as <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
