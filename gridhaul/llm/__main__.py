"""Run one corpus job from the command line: ``python -m gridhaul.llm JOB FOLDER [options]``."""

from gridhaul.__main__ import main
from gridhaul.llm import queries
from gridhaul.plans.catalog import discover_jobs

JOBS = discover_jobs(queries)

if __name__ == "__main__":
    main(jobs=JOBS)
