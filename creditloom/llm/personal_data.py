"""Detect and redact personal data (PII) using only Spark SQL functions, without a shuffle.

A regular expression finds candidate spans, a checksum or range check validates them, and context
words raise or lower their scores. The patterns neither recurse nor rescan a run of characters, so
search time is linear in the length of the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, score double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    Leftmost matches of ``pattern`` that pass ``confirms`` get the base ``score``. A nearby
    ``supporting`` word adds ``CONTEXT_BOOST`` and an ``opposing`` word subtracts
    ``CONTEXT_PENALTY``. A text is searched only if it contains ``marker``, or a digit if no marker
    is set.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()
    marker: str | None = None


def is_card_number(match: Column) -> Column:
    """Check whether a match has 13 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_digits(match)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(F.length(_digits(match)).between(13, 19), passes_luhn).otherwise(
        False
    )


def passes_mod_97(match: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _has_valid_octets(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _has_valid_ipv6_groups(match: Column) -> Column:
    """Check whether an IPv6 address has all eight groups, or fewer with a single ``::``."""
    groups, double_colons = (
        F.regexp_count(match, F.lit(pattern)) for pattern in ("[^:]+", "::")
    )
    return F.when(double_colons == 0, groups == 8).otherwise(
        (double_colons == 1) & (groups < 8)
    )


def _has_phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "teléfono",
)
_REFERENCE_NUMBER_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "part")

# Countries whose IBANs consist of full four-character groups, keyed by the group count after the
# first. Only the length distinguishes such an IBAN from a short word or number that follows it.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
}
_WHOLE_IBAN_GROUPS = "|".join(
    f"(?<=(?:{countries})..)(?: [A-Z0-9]{{4}}){{{groups}}}"
    for groups, countries in _IBAN_GROUPS.items()
)


def _adjacent_digits_pattern(number: str) -> str:
    """Build a regex for a number joined by a space or dash to more digits, e.g. a card's expiry."""
    return (
        rf"(?=[2-6])(?<![0-9])(?:(?<=[0-9][ -]){number}(?![0-9])|{number}(?=[ -][0-9]))"
    )


# Base scores of 0.7 or more are reported in any context; those of 0.3 need a supporting word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.8,
        supporting=(
            "email",
            "e-mail",
            "mail",
            "mailto",
            "contact",
            "correo",
            "courriel",
        ),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        0.7,
        supporting=("ip", "address", "host", "server", "client", "login"),
        opposing=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        is_card_number,
        0.7,
        supporting=_CARD_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_phone_length,
        0.7,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
        marker="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        rf"(?:{_WHOLE_IBAN_GROUPS}"
        r"|[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        passes_mod_97,
        0.7,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_issuable_ssn,
        0.3,
        supporting=("ssn", "social security", "taxpayer"),
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(.-])(?<![0-9)] )"
        r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
        _has_phone_length,
        0.3,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"[23](?<![0-9A-Za-z].)\p{XDigit}{3}(?:::?\p{XDigit}{1,4}){2,}+(?![0-9A-Za-z])",
        _has_valid_ipv6_groups,
        0.7,
        supporting=("ip", "ipv6", "address", "host", "server", "client", "login"),
        marker=":",
    ),
    # These three catch numbers that "card" and "phone" reject because of adjacent digits.
    Recognizer(
        "unbroken_card",
        _adjacent_digits_pattern("[0-9]{15,16}"),
        is_card_number,
        0.6,
        supporting=_CARD_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "grouped_card",
        _adjacent_digits_pattern(
            "[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
        ),
        is_card_number,
        0.3,
        supporting=_CARD_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "grouped_phone",
        r"\+[0-9]{1,3} (?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{4}"
        r"(?![0-9])(?=(?:[ ().-]{0,3}[0-9]){4})",
        _has_phone_length,
        0.6,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
        marker="+",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Detect personal data and return ``doc_id, spans`` for each input row.

    A span is ``kind, start, end, score``, with zero-based code point offsets and an exclusive end.
    Spans are ordered by recognizer, then by start, and those of different kinds may overlap. A null
    or empty text has no spans. Every row gets its own result, even if its id is null or duplicated.
    Other columns are ignored.
    """
    return documents.select(
        "doc_id", _detect_spans(F.col("text"), recognizers, min_score).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, or the longest on a tie.
    All rows and other columns are preserved. Null texts and texts without spans are unchanged.
    """
    text = F.col("text")
    redacted = _let(
        _detect_spans(text, recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _replace_spans(text, spans)).otherwise(
            text
        ),
    )
    return documents.withColumn("text", redacted)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    def run_recognizers(has_digit: Column) -> Column:
        span_arrays = [
            F.when(
                text.contains(recognizer.marker) if recognizer.marker else has_digit,
                _find_validated_spans(text, recognizer),
            ).otherwise(F.array().cast(_SPANS_SCHEMA))
            for recognizer in recognizers
        ]
        return F.filter(F.concat(*span_arrays), lambda span: span["score"] >= min_score)

    return _let(text.rlike("[0-9]"), run_recognizers)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for each match, or null for a match that fails validation.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def locate_matches(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]

        def build_span(match: Column, index: Column, end: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                _score_with_context(recognizer, gaps[index], gaps[index + 1]).alias(
                    "score"
                ),
            )
            return F.when(recognizer.confirms(match), span)

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return _let(
            _prefix_scan(lengths, lambda acc, length: acc + length),
            lambda ends: F.transform(
                matches, lambda match, i: build_span(match, i, ends[i + 1])
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias("matches")
    return _let(
        F.struct(matches, F.split(text, recognizer.pattern).alias("gaps")),
        locate_matches,
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    width = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(" ", F.right(before, width), F.left(after, width))
    score = F.lit(recognizer.score)
    for words, delta in (recognizer.supporting, CONTEXT_BOOST), (
        recognizer.opposing,
        -CONTEXT_PENALTY,
    ):
        if words:
            any_word = "|".join(rf"\Q{word}\E" for word in words)
            score += F.when(
                context.rlike(rf"(?iU)\b(?:{any_word})\b"), delta
            ).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 6)


def _replace_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(precomputed: Column, sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so taking a substring does not scan the preceding characters.
        utf32_text = precomputed["wide"]
        max_ends = precomputed["reach"]

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            gap_end = F.coalesce(
                F.get(sorted_spans, i + 1)["start"] * 4, F.octet_length(utf32_text)
            )
            gap_bytes = F.substr(
                utf32_text, max_ends[i + 1] * 4 + 1, gap_end - max_ends[i + 1] * 4
            )
            # Prepend a space so the decoder does not treat a leading U+FEFF as a byte order mark.
            padded_gap = F.decode(
                F.concat(F.encode(F.lit(" "), "UTF-32"), gap_bytes), "UTF-32"
            )
            starts_group = span["start"] >= max_ends[i]
            return F.concat_ws(
                "", F.when(starts_group, placeholder), F.substr(padded_gap, F.lit(2))
            )

        suffix = F.array_join(F.transform(sorted_spans, redact_segment), "")
        return F.concat(F.left(text, sorted_spans[0]["start"]), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans["end"], F.greatest).alias("reach")
        precomputed = F.struct(F.encode(text, "UTF-32").alias("wide"), max_ends)
        return _let(
            precomputed, lambda precomputed: rebuild_text(precomputed, sorted_spans)
        )

    def compare_spans(left: Column, right: Column) -> Column:
        by_start = F.nullif(left["start"] - right["start"], F.lit(0))
        return F.coalesce(by_start, right["end"] - left["end"])

    return _let(F.array_sort(spans, compare_spans), replace_sorted_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative result of ``combine`` after each value.

    Appending copies the array, so the n values are processed in chunks of about sqrt(n).
    """

    def scan_chunk(prefix: Column, chunk: Column) -> Column:
        results = F.aggregate(
            chunk,
            F.array(F.element_at(prefix, -1)),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )
        return F.concat(prefix, F.slice(results, 2, F.size(chunk)))

    def scan_in_chunks(values: Column) -> Column:
        chunk_size = F.sqrt(F.size(values)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(values) + 1, chunk_size)
        chunks = F.transform(starts, lambda start: F.slice(values, start, chunk_size))
        return F.aggregate(chunks, F.array(F.lit(0)), scan_chunk)

    return _let(values, scan_in_chunks)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
