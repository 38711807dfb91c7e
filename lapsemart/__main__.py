"""Run a job: ``python -m lapsemart --help``."""

from lapsemart.cli import main

main()
