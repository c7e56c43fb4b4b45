"""Test harness for running streaming jobs on manually supplied input files."""

from __future__ import annotations

import os
from pathlib import Path

from clicktide.catalog import JOBS
from clicktide.sources.feeds import TextFeed


class StreamingJobHarness:
    """Runs a streaming job on a directory of text files, restarting it on every ``deliver`` call."""

    def __init__(self, spark, folder: Path, name: str, **options):
        self.inbox = folder / "inbox"
        self.inbox.mkdir(parents=True)
        self.new_job = lambda: JOBS[name](
            spark, TextFeed(str(self.inbox), 1), str(folder / "output"), **options
        )

    def drop(self, *lines: str) -> None:
        """Write the lines to a new input file without running the job."""
        file_index = len(list(self.inbox.iterdir()))
        staging_path = self.inbox / f".{file_index}.log"
        staging_path.write_text("".join(f"{line}\n" for line in lines))
        os.utime(staging_path, (1000 + file_index, 1000 + file_index))
        staging_path.rename(self.inbox / f"{file_index}.log")

    def deliver(self, *lines: str):
        """Write a new input file, run a new job instance on all pending input, and return the job."""
        self.drop(*lines)
        return self.new_job().run()


def make_access_log_line(epoch_s: int, url: str) -> str:
    """Build a synthetic access log line."""
    return f"192.0.2.1 - - 01/01/1970:00:{epoch_s // 60:02}:{epoch_s % 60:02} +0000 GET {url}"
