"""Structured Streaming versions of the ingest, lookup, conversion and labelling jobs."""

from ratebook.streaming.common import stream_table, work_dir
from ratebook.streaming.convert_stream import ConvertStream
from ratebook.streaming.ingest_stream import RateIngestStream
from ratebook.streaming.label_stream import LabelStream
from ratebook.streaming.lookup_stream import LookupStream

__all__ = ["ConvertStream", "LabelStream", "LookupStream", "RateIngestStream", "stream_table",
           "work_dir"]
