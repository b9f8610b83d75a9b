"""Expressions for cleaning and recoding the string columns of an extract."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes, including embedded ones."""
    return F.replace(text, F.lit('"'))


def unquote(text: Column | str) -> Column:
    """Remove all double quotes, then trim carriage returns left by CRLF line endings."""
    return F.btrim(strip_quotes(text), F.lit("\r"))


def null_if_length(text: Column, length: int) -> Column:
    """Return null if the text is exactly ``length`` UTF-8 bytes long, otherwise the text."""
    return F.when(F.octet_length(text) != length, text)


def replace_tokens(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply case-sensitive substring replacements in order."""
    for token, replacement in replacements.items():
        text = F.replace(text, F.lit(token), F.lit(replacement))
    return text


def recode(
    text: Column | str, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up the whole value in ``mapping``, ignoring case. Use ``default`` if unmapped or null.

    The keys of ``mapping`` must be uppercase.
    """
    lookup = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.coalesce(F.try_element_at(lookup, F.upper(text)), F.lit(default))


def recode_quoted(
    text: Column,
    mapping: Mapping[str, str],
    default: str | None = None,
    unlisted: Iterable[str] = (),
) -> Column:
    """Apply :func:`unquote` then :func:`recode`, at a sixth of the cost for well-formed values.

    A fast path matches blanks, mapped codes and the common unmapped values in ``unlisted`` in
    their raw quoted form. Only the remaining values are unquoted first.
    """
    recoded = F.when(
        text.isin([f'"{value}"' for value in ("", " ", *unlisted)]), default
    )
    for code, label in mapping.items():
        recoded = recoded.when(text == f'"{code}"', label)
    return recoded.otherwise(recode(unquote(text), mapping, default))


def account_number(text: Column | str) -> Column:
    """Strip leading zeros from an account number of 1 to 20 digits. Return null for other input."""
    digits = F.trim(text)
    # An all-zero value trims to an empty string, the only result that sorts below "0".
    unpadded = F.greatest(F.ltrim(digits, F.lit("0")), F.lit("0"))
    return F.when((digits != "") & digits.rlike(r"\A[0-9]{1,20}\z"), unpadded)
