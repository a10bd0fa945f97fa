"""Command line of the extraction jobs, for ``spark-submit`` or ``python -m``.

    spark-submit crawlframe/main.py batch INPUT OUTPUT
    spark-submit crawlframe/main.py stream INPUT OUTPUT

Without its two folders a job prints its usage and exits with code 1.
"""

from __future__ import annotations

import argparse
import os
import signal
import sys
import threading

if __package__ in (None, ""):  # started as a file: make the package importable
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from crawlframe.plans.jobs import OUTPUT_FORMATS, batch_extract_job
from crawlframe.session import build_session
from crawlframe.sinks.pages import DEFAULT_SEPARATOR
from crawlframe.streaming.jobs import DEFAULT_TRIGGER, stream_extract_job


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    top = _Parser(prog="crawlframe", description="Turn web archives into pages.")
    jobs = top.add_subparsers(dest="job", required=True)
    batch = jobs.add_parser("batch", help="extract a folder of archives once")
    batch.add_argument("--format", choices=OUTPUT_FORMATS, default="sequencefile")
    stream = jobs.add_parser("stream", help="extract archives as they arrive")
    stream.add_argument("--checkpoint", help="folder for the job's progress (default: OUTPUT-checkpoint)")
    stream.add_argument("--trigger", default=DEFAULT_TRIGGER, help="time between listings")
    stream.add_argument("--once", action="store_true", help="stop when everything present is done")
    for job in (batch, stream):
        job.add_argument("input", help="folder of archives")
        job.add_argument("output", help="folder for the pages")
        job.add_argument("--separator", default=DEFAULT_SEPARATOR, help="between key and HTML in text output")
    return top


def main(arguments: list[str] | None = None) -> None:
    """Run one job; a streaming job runs until a SIGTERM, which lets it stop in order."""
    args = parser().parse_args(arguments)
    spark = build_session()
    if args.job == "batch":
        batch_extract_job(spark, args.input, args.output, sep=args.separator, output_format=args.format)
    else:
        checkpoint = args.checkpoint or f"{args.output.rstrip('/')}-checkpoint"
        query = stream_extract_job(
            spark, args.input, args.output, checkpoint, sep=args.separator, trigger=args.trigger, available_now=args.once
        )
        asked_to_stop = threading.Event()
        signal.signal(signal.SIGTERM, lambda *_: asked_to_stop.set())
        while not query.awaitTermination(1):
            # Between two batches, so that none is cut off.
            if asked_to_stop.is_set() and not query.status["isTriggerActive"]:
                query.stop()
                break
    spark.stop()


if __name__ == "__main__":
    main()
