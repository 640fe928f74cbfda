"""Run a corpus job from the command line: `python -m feedmill.llm JOB`."""

from feedmill.cli import main
from feedmill.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
