"""Read files of any size as *parts*: record-aligned chunks that can be parsed independently.

A small file is a single part. A large file is scanned in parallel splits and divided at record boundaries.
CSV parts are prefixed with the file's header and JSON parts are wrapped in brackets, so the same parser handles all
file sizes and each task holds roughly one part in memory at a time.
"""

import codecs
import logging
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from zoneflow.operators.joins import union_by_name
from zoneflow.operators.records import INVALID_UTF8_MARKER
from zoneflow.sources.listing import LASTING_ERRORS, SharedFolder
from zoneflow.sources.paths import LakePath
from zoneflow.sources.record_ends import SCANNERS_BY_FORMAT, LOOKBACK_BYTES
from zoneflow.workers import map_groups, map_rows

log = logging.getLogger(__name__)

# A longer record implies malformed quoting. It is rejected, and its text is preserved in multiple chunks.
MAX_RECORD_BYTES = 128 << 20

_PLACE = {
    "location": pa.string(),
    "start": pa.int64(),
    "first_position": pa.int64(),
    "problem": pa.string(),
}
PARTS = pa.schema({**_PLACE, "content": pa.string()})
# A null ``stop`` means end of file.
_RANGES = pa.schema(
    {**_PLACE, "format": pa.string(), "stop": pa.int64(), "header_stop": pa.int64()}
)
_SPLITS = pa.schema(
    {
        "location": pa.string(),
        "format": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
    | {"readings": pa.list_(pa.int64())}
)
_ASSUMPTIONS = list(product((False, True), repeat=2))


def read_parts(
    root: LakePath, files_df: DataFrame, part_bytes: int, only_first: bool = False
) -> DataFrame:
    """Read the files given as ``(location, format, length)`` rows into a DataFrame with the ``PARTS`` schema.

    Add ``first_position`` to a record's index within its part to get its index within the file. If ``problem`` is set,
    the content must not be parsed. Invalid UTF-8 bytes are replaced with ``INVALID_UTF8_MARKER``.
    """
    folder = SharedFolder.at(root)
    # Opening a file costs about as much as reading 32 KiB.
    cost, max_length = files_df.agg(
        zeroifnull(F.sum(col("length") + (32 << 10))), zeroifnull(F.max("length"))
    ).first()
    n_tasks = max(
        1, cost >> 27, min(cost >> 20, root.spark.sparkContext.defaultParallelism)
    )
    is_large = col("length") > part_bytes
    range_dfs = [
        files_df.filter(~is_large).selectExpr(
            "location", "format", "0L AS start", "0L AS first_position"
        )
    ]
    if max_length > part_bytes:
        splits_df = files_df.filter(is_large).selectExpr(
            "location",
            "format",
            "length",
            f"explode(sequence(0L, length - 1, {part_bytes})) AS start",
        )
        scanned_df = map_rows(
            splits_df.repartition(n_tasks), partial(_scan, folder, part_bytes), _SPLITS
        )
        range_dfs.append(
            map_groups(
                scanned_df,
                ["location"],
                partial(_align_splits_to_records, MAX_RECORD_BYTES),
                _RANGES,
            )
        )
    selected_ranges_df = union_by_name(range_dfs).filter(
        "start = 0" if only_first else "true"
    )
    return map_rows(
        selected_ranges_df.repartition(n_tasks), partial(_read_ranges, folder), PARTS
    )


def _scan(
    folder: SharedFolder, split_bytes: int, splits: Iterator[dict]
) -> Iterator[dict]:
    """Summarize each split's record boundaries for every quote state in ``_ASSUMPTIONS``.

    Files that cannot be opened are reported later by ``_read_ranges``.
    """
    for split in splits:
        try:
            with folder.open(split["location"]) as file:
                start, stop = (
                    _find_safe_boundary(file, split["start"] + shift, split["length"])
                    for shift in (0, split_bytes)
                )
                data = _read_bytes(file, max(start - LOOKBACK_BYTES, 0), stop).rjust(
                    stop - start + LOOKBACK_BYTES, b"\n"
                )
                # Skip the byte order mark (BOM) by treating it as blank lines.
                if (
                    split["format"] == "csv"
                    and start < 5
                    and _read_bytes(file, 0, 3) == codecs.BOM_UTF8
                ):
                    data = data[5 - start :].rjust(len(data), b"\n")
        except LASTING_ERRORS:
            start, stop, data = 0, 0, bytes(LOOKBACK_BYTES)
        scan_results = []
        for quote_state in _ASSUMPTIONS:
            ends, *state = SCANNERS_BY_FORMAT[split["format"]](data, *quote_state)
            first_end, last_end = (
                ends[[0, -1]] + start - LOOKBACK_BYTES if len(ends) else (0, 0)
            )
            scan_results += map(int, (len(ends), first_end, last_end, *state))
        yield split | {"start": start, "stop": stop, "readings": scan_results}


def _find_safe_boundary(file: pa.NativeFile, offset: int, length: int) -> int:
    """Return the first UTF-8 character boundary at or after ``offset`` not preceded by a quote, backslash or CR."""
    while 0 < offset < length:
        if match := re.search(
            rb'[^"\\\r](?=[^\x80-\xbf])', _read_bytes(file, offset - 1, offset + 4096)
        ):
            return min(offset + match.start(), length)
        offset += 4096
    return min(offset, length)


def _align_splits_to_records(max_record_bytes: int, splits: pa.Table) -> pa.Table:
    """Convert one file's splits to byte ranges that end at the last record boundary in each split.

    Parser state is propagated from the start of the file, where it is known.
    """
    splits = splits.sort_by([("start", "ascending"), ("stop", "ascending")])
    split_stops = splits["stop"].to_numpy()
    scan_results = (
        pc.list_flatten(splits["readings"]).to_numpy().reshape(len(splits), 2, 2, -1)
    )
    last_quote_split = scan_results[:, 0, 0, -1].nonzero()[0].max(initial=-1)
    # Each boundary is (byte offset, number of preceding records, whether the record ending there is too long).
    boundaries = [(0, 0, False)]
    header_stop = 0
    quoted = 0
    depth = 0
    for index, by_state in enumerate(scan_results):
        n_ends, first_end, last_end, quoted, ends_depth, depth_change, _ = by_state[
            quoted, int(index == last_quote_split)
        ]
        if n_ends and depth + ends_depth == 1:
            prev_offset, n_preceding, _ = boundaries[-1]
            if first_end - prev_offset > max_record_bytes:
                boundaries.append((first_end, n_preceding + 1, True))
            boundaries.append((last_end, n_preceding + n_ends, False))
            header_stop = header_stop or first_end
        depth += depth_change
    boundaries.append(
        (None, None, split_stops[-1] - boundaries[-1][0] > max_record_bytes)
    )

    file_info = splits.select(["location", "format"])[:1].to_pylist()[0]
    header_stop = header_stop if file_info["format"] == "csv" else 0
    ranges = []
    for (start, n_preceding, _), (stop, _, is_too_long) in pairwise(boundaries):
        if is_too_long or header_stop > max_record_bytes:
            inner_stops = split_stops[
                (split_stops > start) & (split_stops < (stop or split_stops[-1]))
            ]
            chunks = pairwise([start, *sorted(set(inner_stops)), stop])
            rejected = file_info | {
                "first_position": n_preceding,
                "problem": "too_long",
            }
            ranges += [
                rejected | {"start": chunk[0], "stop": chunk[1]} for chunk in chunks
            ]
        else:
            header = (
                {"header_stop": header_stop, "first_position": n_preceding - 1}
                if start and header_stop
                else {}
            )
            ranges.append(
                file_info
                | {"start": start, "stop": stop, "first_position": n_preceding}
                | header
            )
    return pa.Table.from_pylist(ranges, _RANGES)


def _read_ranges(folder: SharedFolder, ranges: Iterator[dict]) -> Iterator[dict]:
    for part in ranges:
        start, stop = part["start"], part.get("stop")
        try:
            with folder.open(part["location"]) as file:
                data = _read_bytes(file, 0, part.get("header_stop") or 0) + _read_bytes(
                    file, start, stop or file.size()
                )
        except LASTING_ERRORS as error:
            log.warning("The file %s cannot be read: %s", part["location"], error)
            yield part | {
                "problem": (
                    "missing" if isinstance(error, FileNotFoundError) else "unreadable"
                )
            }
            continue
        # Only add brackets to parts that contain an object; otherwise both halves of "[{},]" would be valid arrays.
        if part["format"] == "json" and not part.get("problem") and b"{" in data:
            data = b"[" * (start > 0) + (data[:-1] + b"]" if stop else data)
        yield part | {"content": _decode_utf8(data)}


def _read_bytes(file: pa.NativeFile, start: int, stop: int) -> bytes:
    return file.read_at(stop - start, start) if stop > start else b""


def _decode_utf8(data: bytes) -> str:
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    chunks = data.split(replacement_char.encode())
    return replacement_char.join(
        chunk.decode(errors="replace").replace(replacement_char, INVALID_UTF8_MARKER)
        for chunk in chunks
    )
