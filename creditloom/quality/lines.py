"""Detect malformed extract lines that the loader pads, truncates or coerces to 0."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import NUMBER_OR_EMPTY, is_malformed_number
from creditloom.operators.frames import with_optimizer_barrier
from creditloom.schemas import DISTRICT_MEASURES, FILE_COLUMNS, KINDS
from creditloom.sources.archive import data_lines
from creditloom.sources.extracts import QUOTED_KINDS, field_at, split_line

_ERROR_COUNT_COLUMNS = ("missing_fields", "surplus_fields", "bad_numbers")


def extract_load_warnings(lines: DataFrame) -> DataFrame:
    """Return archived lines with missing fields, extra fields or malformed numeric values.

    Nearly all lines are valid, so a regex filters those out first and only the rest are split.
    """

    def by_kind(build_expr: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("kind") == kind, build_expr(kind)) for kind in KINDS)
        )

    candidates = with_optimizer_barrier(
        data_lines(lines).filter(~by_kind(_matches_valid_line_pattern))
    )
    error_counts = F.inline(F.array(by_kind(_count_line_errors)))
    checked_lines = candidates.select(
        "file_name", "line_no", "kind", error_counts, "line_text"
    )
    return checked_lines.filter(F.greatest(*_ERROR_COUNT_COLUMNS) > 0)


def _numeric_fields(kind: str) -> list[bool]:
    return [
        data_type != "string" or name in DISTRICT_MEASURES
        for name, data_type in FILE_COLUMNS[kind].items()
    ]


def _matches_valid_line_pattern(kind: str) -> Column:
    text_pattern = '(?:"[^";]*+"|[^";]*+)' if kind in QUOTED_KINDS else "[^;]*+"
    patterns = (
        NUMBER_OR_EMPTY if numeric else text_pattern
        for numeric in _numeric_fields(kind)
    )
    return F.col("line_text").rlike(rf"\A{';'.join(patterns)}\r?\z")


def _count_line_errors(kind: str) -> Column:
    quoted = kind in QUOTED_KINDS
    numeric_mask = _numeric_fields(kind)
    fields = split_line(F.col("line_text"), quoted)
    positions = F.lit(
        [position for position, numeric in enumerate(numeric_mask) if numeric]
    )
    malformed = F.filter(
        positions, lambda i: is_malformed_number(F.trim(field_at(fields, i, quoted)))
    )
    size_diff = F.size(fields) - len(numeric_mask)
    counts = (
        F.greatest(-size_diff, F.lit(0)),
        F.greatest(size_diff, F.lit(0)),
        F.size(malformed),
    )
    return F.struct(
        *(
            count.alias(name)
            for name, count in zip(_ERROR_COUNT_COLUMNS, counts, strict=True)
        )
    )
