"""Command-line entry point for corpus queries: ``python -m studytrail.llm --help``."""

from studytrail.cli import main
from studytrail.llm import queries

COMMANDS = {
    query.__name__: query
    for query in (
        queries.predicted_languages,
        queries.near_duplicates,
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.quality_verdicts,
        queries.importance_sample,
        queries.source_mix,
        queries.shard_assignments,
        queries.formatted_conversations,
        queries.archived_pages,
    )
}

if __name__ == "__main__":
    main(commands=COMMANDS)
