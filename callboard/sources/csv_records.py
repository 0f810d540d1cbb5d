"""CSV files whose quoted cells hold line breaks, read in splits by many tasks.

Where a split begins, a quoted cell may be open, which only the text before it tells. So a first
pass finds, per split, how it ends if a cell is open at its start and if none is. Together these
say which splits really begin inside a cell. The record that runs into such a split is completed
by the task that has its beginning.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator

from pyspark import RDD, cloudpickle
from pyspark.sql import SparkSession

# The functions below travel with their tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 64 << 20

# A quoted cell, quotes inside it doubled, or a plain one, which may have quotes behind its first character.
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+)'
_WHOLE_CELLS = re.compile(rf"{_CELL}(?:,{_CELL})*+")
_REST_OF_CELL = re.compile(rf'[^"]*+(?:""[^"]*+)*+"[^,]*+(?:,{_CELL})*+')


def ends_open(line: str, opened: bool) -> bool:
    """Whether a quoted cell is open at the end of the line, given whether one is at its start."""
    if '"' not in line:
        return opened
    return (_REST_OF_CELL if opened else _WHOLE_CELLS).fullmatch(line) is None


def _split_ends(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[bool, bool, bool]]:
    """Whether a split begins its file, and whether it ends inside a cell if it begins outside or inside one."""
    first, outside, inside = False, False, True
    for offset, line in lines:
        first = first or offset == 0
        if '"' in line:
            same = outside == inside
            outside = ends_open(line, outside)
            inside = outside if same else ends_open(line, inside)
    yield first, outside, inside


def _head(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
    """The lines that a split which begins inside a cell has of that record, and whether the record ends there."""
    found = []
    for _, line in lines:
        found.append(line)
        if not ends_open(line, True):
            yield found, True
            return
    yield found, False


def _records(lines: Iterable[tuple[int, str]], opened: bool, rest: list[str]) -> Iterator[str]:
    """The records that begin in a split, but for the file's header; ``rest`` completes the last one."""
    header, held, skip = False, [], opened
    for offset, line in lines:
        header = header or offset == 0
        opened = ends_open(line, opened)
        if not skip:
            held.append(line)
        if opened:
            continue
        record, held, skip = "\n".join(held).removesuffix("\r"), [], False
        if record and header:
            header = False
        elif record:
            yield record
    if held:
        yield "\n".join([*held, *rest]).removesuffix("\r")


def csv_records(spark: SparkSession, paths: str | list[str]) -> RDD[str]:
    """The records of CSV files with a header, one text each. Lines end in a line feed, with or without a carriage return.

    The driver gets three flags per split, and the text of the records that cross from one split into another.
    """
    paths = [paths] if isinstance(paths, str) else paths
    lines = spark.sparkContext.newAPIHadoopFile(
        ",".join(re.sub(r"([\\,])", r"\\\1", p) for p in paths), "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n", "mapreduce.input.fileinputformat.split.maxsize": str(SPLIT_BYTES)})
    # A split is one partition, and the splits of a file follow each other.
    opened, state = [], False
    for first, outside, inside in lines.mapPartitions(_split_ends).collect():
        opened.append(state and not first)
        state = inside if opened[-1] else outside
    crossed = [n for n, inside in enumerate(opened) if inside]
    heads = dict(zip(crossed, spark.sparkContext.runJob(lines, _head, crossed) if crossed else []))
    rest: dict[int, list[str]] = {}
    for n in crossed:
        owner = n - 1
        while owner in heads and not heads[owner][1]:
            owner -= 1
        rest.setdefault(owner, []).extend(heads[n][0])
    return lines.mapPartitionsWithIndex(lambda n, rows: _records(rows, opened[n], rest.get(n, [])))
