"""Run one corpus operator with its production settings on a data directory and write the result as Parquet."""

import argparse

from skyledger.llm import queries
from skyledger.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.deduplicated_lines,
        queries.repeated_substrings,
        queries.simhash_groups,
        queries.recurrent_lm_scores,
        queries.nearest_vectors,
        queries.temperature_mix,
        queries.packed_pieces,
        queries.balanced_shards,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other input tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    _QUERIES[options.query](build_session(), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
