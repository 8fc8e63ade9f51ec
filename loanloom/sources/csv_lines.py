"""Record boundary detection within one input split of a CSV file.

Lines form a multiline record if the first ends inside a quoted field and together they contain
exactly the expected number of well-formed fields. Otherwise each line is a separate record, so a
malformed quote affects only its own line.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTED_FIELD_PATTERN = re.compile(rb'(?:"[^"]*")+')
MALFORMED_PATTERN = re.compile(rb'[^,]"|"[^,]|\r')
RECORDS_PER_BATCH = 4096


def count_separators(
    line: bytes, starts_in_quotes: bool, ends_in_quotes: bool
) -> int | None:
    """Count field separators in one line of a multiline record, or return None if it is malformed."""
    balanced = b'"' * starts_in_quotes + (
        line + b'"' if ends_in_quotes else line.removesuffix(b"\r")
    )
    masked = QUOTED_FIELD_PATTERN.sub(b'"', balanced)
    return None if MALFORMED_PATTERN.search(masked) else masked.count(b",")


@dataclass
class RecordBoundaryTracker:
    """Tracks multiline record boundaries across lines that contain quotes.

    ``start`` is the index of the open record's first line, or None if no record is open.
    """

    width: int
    start: int | None = None
    separators: int = 0

    def completes(self, line_index: int, line: bytes) -> bool:
        """Consume the next line and return whether it completes the open record."""
        odd_quotes = line.count(b'"') % 2 == 1
        if self.start is not None:
            line_separators = count_separators(line, True, not odd_quotes)
            if (
                line_separators is not None
                and not odd_quotes
                and self.separators + line_separators < self.width
            ):
                self.separators += line_separators
                return False
            self.start = None
            if (
                line_separators is not None
                and odd_quotes
                and self.separators + line_separators == self.width - 1
            ):
                return True
        if (
            odd_quotes
            and (initial_separators := count_separators(line, False, True)) is not None
        ):
            self.start, self.separators = line_index, initial_separators
        return False


@dataclass
class SplitBoundaries:
    """Parser state for records that cross the start or end of a split.

    The head runs through ``head_end``, the first line with an odd number of quotes. The record
    still open at the end of the split is tracked by ``after_head`` if the head completes a record
    from an earlier split, and by ``alone`` otherwise.
    """

    width: int
    lines: int = 0
    head_end: int | None = None
    head_separators: int | None = 0
    alone: RecordBoundaryTracker = field(init=False)
    after_head: RecordBoundaryTracker = field(init=False)

    def __post_init__(self) -> None:
        self.alone, self.after_head = RecordBoundaryTracker(
            self.width
        ), RecordBoundaryTracker(self.width)

    def take(self, line: bytes) -> None:
        """Consume the next line and update the boundary state."""
        line_index, self.lines = self.lines, self.lines + 1
        if b'"' not in line:
            return
        self.alone.completes(line_index, line)
        if self.head_end is not None:
            self.after_head.completes(line_index, line)
            return
        odd_quotes = line.count(b'"') % 2 == 1
        self.head_end = line_index if odd_quotes else None
        if self.head_separators is not None:
            line_separators = count_separators(line, True, not odd_quotes)
            self.head_separators = (
                None
                if line_separators is None
                else self.head_separators + line_separators
            )


SPLIT_BOUNDARIES_SCHEMA = """path string, split_start bigint, header binary, lines bigint, head_end bigint,
    head_separators bigint, alone array<bigint>, after_head array<bigint>"""


def describe_splits(batches: Iterator[pa.RecordBatch], width: int, shape: pa.Schema):
    """Yield one ``SPLIT_BOUNDARIES_SCHEMA`` row per split from (path, split start, line) rows.

    An open record is encoded as ``[start line index, separator count]``.
    """
    for (path, split_start), rows in groupby(_iter_rows(batches), lambda row: row[:2]):
        bounds, header = SplitBoundaries(width), None
        for _, _, line in rows:
            header = (
                line.removesuffix(b"\r") if split_start == bounds.lines == 0 else header
            )
            bounds.take(line)
        open_records = [
            [t.start, t.separators] for t in (bounds.alone, bounds.after_head)
        ]
        row = (
            path,
            split_start,
            header,
            bounds.lines,
            bounds.head_end,
            bounds.head_separators,
            *open_records,
        )
        yield pa.record_batch([[value] for value in row], schema=shape)


FRAGMENT_SCHEMA = "record_id bigint, file_name string, text binary, part bigint"


def assemble(batches: Iterator[pa.RecordBatch], width: int, shape: pa.Schema):
    """Yield batches of ``FRAGMENT_SCHEMA`` rows from lines annotated with their split's plan.

    ``part`` is null for a complete record. A record that spans splits is emitted as one fragment
    per line, with the line number in ``part``.
    """
    splits = groupby(_iter_rows(batches), lambda row: row[1:])
    fragments = (
        fragment
        for plan, rows in splits
        for fragment in _iter_fragments(rows, width, *plan)
    )
    while batch := list(islice(fragments, RECORDS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), schema=shape)


def _iter_fragments(
    rows, width, file_name, first_line, head_lines, head_record_id, tail_start
) -> Iterator[tuple]:
    tracker, buffer = RecordBoundaryTracker(width), []
    for line_index, (line, *_) in enumerate(rows):
        line_number = first_line + line_index
        if not head_lines <= line_index < tail_start:
            yield (
                head_record_id if line_index < head_lines else first_line + tail_start
            ), file_name, line, line_number
        elif b'"' in line and tracker.completes(line_number, line):
            text = b"\n".join(
                [
                    *(buffered_line for _, buffered_line in buffer),
                    line.removesuffix(b"\r"),
                ]
            )
            yield buffer[0][0], file_name, text, None
            buffer = []
        else:
            if buffer and tracker.start != buffer[0][0]:
                yield from _single_line_records(buffer, file_name)
                buffer = []
            if tracker.start is None:
                yield line_number, file_name, line.removesuffix(b"\r"), None
            else:
                buffer.append((line_number, line))
    yield from _single_line_records(buffer, file_name)


def _single_line_records(
    lines: Iterable[tuple[int, bytes]], file_name: str
) -> Iterator[tuple]:
    return (
        (line_number, file_name, line.removesuffix(b"\r"), None)
        for line_number, line in lines
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
