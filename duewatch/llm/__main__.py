"""CLI entry point for corpus jobs: ``python -m duewatch.llm JOB --data-dir FOLDER``."""

from duewatch import cli
from duewatch.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
