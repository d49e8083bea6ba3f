"""Executor-side helpers to parse one CSV file in many byte ranges.

A range starts at any line, and that line may lie inside a quoted field.  So each
range is first scanned for both cases: starting outside quotes and inside.  The outcomes
of all ranges, joined in order, tell which case holds where.  This module runs inside
Python workers and is shipped to them by value.
"""

from __future__ import annotations

import pyarrow as pa

from cpikit.sources import feed_codec

QUOTE, COMMA = b'"', b","


def ends_inside(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is still open after the line, by the rules of Python's csv module."""
    at = 0
    if QUOTE not in line:
        return inside
    while True:
        if inside:
            at = line.find(QUOTE, at) + 1
            if not at:
                return True
            if line[at : at + 1] == QUOTE:  # a doubled quote is part of the field
                at += 1
                continue
        elif line[at : at + 1] == QUOTE:
            inside, at = True, at + 1
            continue
        inside, at = False, line.find(COMMA, at) + 1
        if not at:
            return False


def outcome_batches(batches):
    """``mapInArrow`` body: per range whether a field is open at its end, for either case at its start.

    ``closes`` tells whether a field that is open at the start ends within the range.
    """
    outcomes: dict[int, list[bool]] = {}
    for batch in batches:
        for start, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            state = outcomes.setdefault(start, [False, True, False])
            if QUOTE in line:
                outside, inside = ends_inside(line, state[0]), ends_inside(line, state[1])
                state[:] = outside, inside, state[2] or not inside
    columns = [[*outcomes], *([state[n] for state in outcomes.values()] for n in range(3))]
    kinds = pa.int64(), pa.bool_(), pa.bool_(), pa.bool_()
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["start", "outside", "inside", "closes"])


def range_states(outcomes: list[tuple[int, bool, bool, bool]]) -> dict[int, int | None]:
    """For each range the start of the range whose last record runs on into it, or None.

    ``outcomes`` holds the rows of :func:`outcome_batches`.
    """
    states, owner = {}, None
    for start, outside, inside, closes in sorted(outcomes):
        states[start] = owner
        if owner is None:
            owner = start if outside else None
        elif closes:
            owner = start if inside else None
    return states


def records_of(batches, states: dict[int, int | None]):
    """Yield (owner, place, record) for every record or piece of one; whole records have no owner.

    A range's borders may cut records into pieces.  A piece's owner is the start of the
    range where its record began, its place the start of its own range.  The header,
    the first record that is not blank, is left out.
    """
    start, owner, current, inside, headed = None, None, [], False, True
    for batch in batches:
        for begin, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if begin != start:
                if current:
                    yield start if owner is None else owner, start, b"\n".join(current)
                start, owner, current = begin, states[begin], []
                inside, headed = owner is not None, begin > 0
            current.append(line)
            inside = ends_inside(line, inside)
            if not inside:
                record = b"\n".join(current)
                if headed:
                    yield owner, start, record
                headed = headed or bool(record.strip(b"\r"))
                current, owner = [], None
    if current:
        if not headed:
            raise ValueError("the header is cut in two; read the file in larger ranges")
        yield start if owner is None else owner, start, b"\n".join(current)


def record_batches(states: dict[int, int | None], header: str, encoding: str):
    """``mapInArrow`` body: the fields of the records that lie in one range."""

    def run(batches):
        waiting = []
        for owner, _, record in records_of(batches, states):
            if owner is None:
                waiting.append(record)
                if len(waiting) >= feed_codec.ROWS_AT_ONCE:
                    yield parsed(waiting, header, encoding)
                    waiting = []
        yield parsed(waiting, header, encoding)

    return run


def piece_batches(states: dict[int, int | None]):
    """``mapInArrow`` body: the pieces of the records that borders cut, at most two per range."""

    def run(batches):
        for owner, place, piece in records_of(batches, states):
            if owner is not None:
                yield pa.RecordBatch.from_pydict({"owner": [owner], "place": [place], "piece": [piece]})

    return run


def parsed(records: list[bytes], header: str, encoding: str) -> pa.RecordBatch:
    """The required fields of whole records; undecodable bytes are dropped."""
    text = b"\n".join([*records, b""]).decode(encoding, "ignore")
    rows = [*feed_codec.parse(f"{header}\n{text}")[1]]
    fields = zip(*rows) if rows else [[]] * len(feed_codec.REQUIRED)
    return pa.RecordBatch.from_arrays([pa.array(f, pa.string()) for f in fields], [*feed_codec.REQUIRED])


def joined_batches(header: str, encoding: str):
    """``mapInArrow`` body: parse records given as ordered lists of their pieces."""

    def run(batches):
        for batch in batches:
            yield parsed([b"\n".join(p["piece"] for p in pieces) for pieces in batch.column(0).to_pylist()], header, encoding)

    return run
