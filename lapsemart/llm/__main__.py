"""``python -m lapsemart.llm QUERY DATA_DIR`` runs one of the corpus queries."""

from lapsemart.cli import main
from lapsemart.llm.queries import JOBS

main(jobs=JOBS)
