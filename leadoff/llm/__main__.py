"""CLI entry point for the corpus jobs: `python -m leadoff.llm JOB DATA_DIR [--save FOLDER]`."""

from leadoff.cli import main
from leadoff.llm import queries

main(modules=[queries])
