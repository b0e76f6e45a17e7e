"""Run a corpus query on a data directory via `python -m txforge.llm` or `spark-submit`."""

from txforge.catalog import discover_jobs
from txforge.cli import main
from txforge.llm import queries

main(
    jobs={
        name: job
        for name, job in discover_jobs(queries).items()
        if job is not queries.read_table
    }
)
