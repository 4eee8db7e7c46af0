"""Run a corpus job from the command line: ``python -m meterhouse.llm JOB FOLDER [options]``."""

from meterhouse.cli import main
from meterhouse.llm.jobs import JOBS

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
