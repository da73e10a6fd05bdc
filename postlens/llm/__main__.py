"""Run a corpus job: `python -m postlens.llm <job> <data_dir> [options]`."""

from postlens.cli import get_module_jobs, main
from postlens.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
