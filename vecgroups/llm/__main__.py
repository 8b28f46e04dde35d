"""Command-line entry point: ``python -m vecgroups.llm JOB INPUT OUTPUT [options]``."""

from vecgroups.cli import main
from vecgroups.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
