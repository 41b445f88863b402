"""Find record boundaries within one split of a large file.

A split may start inside a quoted string, so it is scanned once per possible quote state. Each scanner takes the
split's bytes, prefixed with the preceding ``LOOKBACK_BYTES`` bytes. A split never ends with a quote, backslash or
carriage return, because interpreting those depends on the next byte.
"""

import re
from typing import NamedTuple

import numpy as np

LOOKBACK_BYTES = 2

_QUOTE, _COMMA, _LF, _CR = b'",\n\r'


class ScanResult(NamedTuple):
    # The exclusive end offset of each record.
    ends: np.ndarray
    ends_quoted: bool = False
    # The nesting depth at these boundaries and at the end of the split, both relative to the start of the split.
    # Records are at absolute depth 1 in the file.
    depth: int = 1
    depth_change: int = 0
    has_quotes: bool = False


def in_text(data: bytes, quoted: bool, has_last_quote: bool) -> ScanResult:
    buf = np.frombuffer(data + b" ", np.uint8)
    return ScanResult(
        _drop_lookback_offsets(
            np.flatnonzero((buf[:-1] == _LF) | (buf[:-1] == _CR) & (buf[1:] != _LF))
        )
        + 1
    )


def in_csv(data: bytes, quoted: bool, has_last_quote: bool) -> ScanResult:
    """Find CSV record boundaries, ignoring blank lines and newlines inside quoted fields.

    Only odd-length runs of quotes affect the state: they close a quoted field, or open one at the start of a field.
    If the file's last such run would open a field, it is unterminated and is treated as literal text.
    """
    buf = np.frombuffer(data, np.uint8)
    starts, stops = (
        np.flatnonzero(
            np.diff(buf[LOOKBACK_BYTES:] == _QUOTE, prepend=False, append=False)
        )
        .reshape(-1, 2)
        .T
    )
    quote_runs = starts[(stops - starts) % 2 == 1] + LOOKBACK_BYTES
    # A run in the middle of a field always resets the state to unquoted. Any other run toggles it.
    toggles = np.append(quoted, np.isin(buf[quote_runs - 1], (_COMMA, _LF)))
    n_toggles = np.cumsum(toggles)
    in_quotes = (n_toggles - np.maximum.accumulate(n_toggles * ~toggles)) % 2 == 1
    in_quotes[-1] &= not has_last_quote

    newlines = _drop_lookback_offsets(np.flatnonzero(buf == _LF))
    is_blank = buf[newlines - 1 - (buf[newlines - 1] == _CR)] == _LF
    ends = newlines[~is_blank & ~in_quotes[np.searchsorted(quote_runs, newlines)]] + 1
    return ScanResult(ends, in_quotes[-1], has_quotes=len(quote_runs) > 0)


def in_json(data: bytes, quoted: bool, has_last_quote: bool) -> ScanResult:
    """Find candidate boundaries between JSON array elements: the unquoted commas with the lowest nesting depth."""
    buf = np.frombuffer(
        b" " * LOOKBACK_BYTES + re.sub(rb"(?s)\\.", b"  ", data[LOOKBACK_BYTES:]),
        np.uint8,
    )
    token_offsets = np.flatnonzero(np.isin(buf, list(b'",[]{}')))
    in_quotes = np.logical_xor.accumulate(
        np.append(quoted, buf[token_offsets] == _QUOTE)
    )
    token_offsets = token_offsets[~in_quotes[1:]]
    depth_deltas = np.isin(buf[token_offsets], list(b"[{")).astype(int) - np.isin(
        buf[token_offsets], list(b"]}")
    )
    is_comma = buf[token_offsets] == _COMMA
    comma_depths = np.cumsum(depth_deltas)[is_comma]
    min_depth = comma_depths.min(initial=len(data))
    return ScanResult(
        token_offsets[is_comma][comma_depths == min_depth] + 1,
        in_quotes[-1],
        min_depth,
        depth_deltas.sum(),
    )


SCANNERS_BY_FORMAT = {"txt": in_text, "csv": in_csv, "json": in_json}


def _drop_lookback_offsets(offsets: np.ndarray) -> np.ndarray:
    return offsets[offsets >= LOOKBACK_BYTES]
