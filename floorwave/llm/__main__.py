"""CLI entry point for the corpus jobs: ``python -m floorwave.llm JOB DATA_DIR [options]``."""

from floorwave.cli import discover_jobs, main
from floorwave.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
