"""Command-line entry point for running a corpus job on a directory of tables."""

import sys

from slopewise.__main__ import main
from slopewise.llm import jobs

JOBS = (
    jobs.html_main_text,
    jobs.url_filter,
    jobs.quality_rules,
    jobs.license_scan,
    jobs.language_model_scores,
    jobs.jaccard_join,
    jobs.embedding_duplicates,
    jobs.pii_pseudonyms,
    jobs.curriculum_mix,
    jobs.sequence_packing,
)

if __name__ == "__main__":
    sys.exit(main(commands={job.__name__: job for job in JOBS}))
