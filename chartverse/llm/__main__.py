"""Command-line interface: `python -m chartverse.llm JOB --input FOLDER [--output FOLDER] [options]`."""

from chartverse.cli import main
from chartverse.llm import jobs

main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
