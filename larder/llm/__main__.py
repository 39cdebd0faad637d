"""CLI entry point with one command per corpus job: ``python -m larder.llm <job> ...``."""

from larder.cli import jobs_in, main
from larder.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
