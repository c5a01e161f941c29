"""`python -m loadbay.llm <job>` applies one corpus operator to a data directory."""

from loadbay.llm.cli import run_job
from loadbay.llm.queries import QUERIES

if __name__ == "__main__":
    run_job({query.__name__: query for query in QUERIES})
