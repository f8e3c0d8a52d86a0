"""Korean money labels and display widths, as Spark column expressions."""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money units by size: trillion (조), hundred million (억), ten thousand (만), with decimals shown.
MONEY_UNITS = [(10**12, 2, "조원"), (10**8, 1, "억원"), (10**4, 1, "만원")]
PLAIN_SUFFIX = "원"


def currency_label(x: Column) -> Column:
    """Label a money value; the unit is chosen from |x| before rounding.

    ``format_number`` rounds half-even from the exact binary value and writes
    ',' thousands separators, never an exponent.
    """
    a = F.abs(x)
    out = None
    for unit, decimals, suffix in MONEY_UNITS:
        text = F.concat(F.format_number(x / F.lit(float(unit)), decimals), F.lit(suffix))
        out = F.when(a >= F.lit(float(unit)), text) if out is None else out.when(a >= F.lit(float(unit)), text)
    return out.otherwise(F.concat(F.format_number(x, 0), F.lit(PLAIN_SUFFIX)))


@functools.lru_cache(maxsize=1)
def wide_char_class() -> str:
    """A regex class of every code point whose East Asian width is Wide or Fullwidth.

    Built from the running Python's Unicode tables rather than written out.
    """
    ranges = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        wide = unicodedata.east_asian_width(chr(cp)) in ("W", "F")
        if wide and start is None:
            start = cp
        if not wide and start is not None:
            ranges.append((start, prev))
            start = None
        prev = cp
    if start is not None:
        ranges.append((start, prev))
    return "[" + "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" if a != b else f"\\x{{{a:X}}}" for a, b in ranges) + "]"


def display_width(text: Column) -> Column:
    """Terminal cells of a text: wide and fullwidth characters count 2, others 1."""
    return (F.length(text) + F.regexp_count(text, F.lit(wide_char_class()))).cast("int")


def aligned_line(cells: Sequence[Column], widths: Sequence[int], right: Sequence[bool], gap: str = "  ") -> Column:
    """One text line in which every cell fills its column's width in terminal cells.

    ``right`` tells which columns hold numbers and end flush.
    """
    parts: list[Column] = []
    for cell, width, flush in zip(cells, widths, right, strict=True):
        spaces = F.repeat(F.lit(" "), F.lit(width) - display_width(cell))
        parts += [F.lit(gap), spaces, cell] if flush else [F.lit(gap), cell, spaces]
    return F.concat(*parts[1:])
