"""Structured Streaming jobs that incrementally update vectors, sketches and search results."""

from vecgroups.streaming.feeds import DailyTripleWatch, MomentTracker, SketchTracker
from vecgroups.streaming.job import StreamJob
from vecgroups.streaming.lines import LineLoader
from vecgroups.streaming.triples import CountTracker, TripleReporter

__all__ = [
    "CountTracker",
    "DailyTripleWatch",
    "LineLoader",
    "MomentTracker",
    "SketchTracker",
    "StreamJob",
    "TripleReporter",
]
