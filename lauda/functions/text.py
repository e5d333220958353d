"""Individual text cleaning steps, each mapping a string column to a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauda.functions import patterns

# Each repair at least halves the non-ASCII characters, and a Spark string has fewer than 2**31.
_MAX_REPAIRS = 31


def count_matches(text: Column, pattern: str) -> Column:
    """Count non-overlapping matches; null for a null text."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def digest(text: Column) -> Column:
    """Compute the SHA-256 digest, so that texts can be compared without shuffling their content."""
    return F.unhex(F.sha2(text, 256))


def trim(text: Column) -> Column:
    """Strip all Unicode whitespace from both ends."""
    return F.btrim(text, F.lit(patterns.SPACE_CHARACTERS))


def is_wrapped_in_braces(text: Column) -> Column:
    """Check whether the text is enclosed in braces; false for null."""
    return _has_braces(trim(F.coalesce(text, F.lit(""))))


def unwrap(text: Column) -> Column:
    """Remove one ``{"..."}`` wrapper; null becomes ''.

    The wrapper is not JSON: inner quotes are doubled and backslashes are literal.
    Most pages match that format exactly, so a fast path strips two bytes per end without a regex.
    """
    has_exact_wrapper = (
        text.startswith('{"') & text.endswith('"}') & (F.octet_length(text) >= 4)
    )
    trimmed = trim(F.coalesce(text, F.lit("")))
    inner = trim(strip_ends(trimmed, 1))
    unquoted = F.regexp_replace(inner, patterns.QUOTED_TEXT, "$1")
    return (
        F.when(has_exact_wrapper, unescape_quotes(strip_ends(text, 2)))
        .when(_has_braces(trimmed), unescape_quotes(unquoted))
        .otherwise(trimmed)
    )


def strip_ends(text: Column, num_chars: int) -> Column:
    """Strip ``num_chars`` ASCII characters from each end. Byte slicing avoids a character count."""
    num_bytes = F.octet_length(text) - 2 * num_chars
    return F.substring(text.cast("binary"), num_chars + 1, num_bytes).cast("string")


def unescape_quotes(text: Column) -> Column:
    """Replace each pair of double quotes with one."""
    return F.replace(text, F.lit('""'), F.lit('"'))


def repair_encoding(text: Column) -> Column:
    """Undo one layer of UTF-8 decoded as Latin-1, or keep the text if it does not fully decode."""
    decoded = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(text.rlike(patterns.LATIN1_TEXT), decoded), text)


def repair_until_stable(text: Column) -> Column:
    """Unwrap and repair until the text stops changing; return a struct of ``text`` and ``passes``.

    Any pass that changes the text removes a brace, repairs the encoding or does the final trim.
    This bounds the number of passes, so they can run as a single per-row fold.
    """

    def make_state(current_text: Column, passes: Column) -> Column:
        return F.struct(current_text.alias("text"), passes.alias("passes"))

    def apply_pass(state: Column, pass_index: Column) -> Column:
        def next_state(repaired: Column) -> Column:
            return make_state(
                repaired, pass_index + (repaired != state["text"]).cast("int")
            )

        # Wrap intermediate texts in single-element arrays so that each is evaluated only once.
        repaired = F.transform(F.array(unwrap(state["text"])), repair_encoding)
        still_changing = state["passes"] == pass_index
        return F.when(still_changing, F.transform(repaired, next_state)[0]).otherwise(
            state
        )

    initial_text = F.coalesce(text, F.lit(""))
    last_pass = F.regexp_count(initial_text, F.lit(r"\{")) + _MAX_REPAIRS
    return F.aggregate(
        F.sequence(F.lit(0), last_pass), make_state(initial_text, F.lit(0)), apply_pass
    )


def compose_accents(text: Column) -> Column:
    """Normalize to Unicode NFC using the ICU library that ships with Spark 4.

    Catalyst does not push filters past a reflective call, so filter rows before cleaning them.
    """
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    method = F.lit("compose")
    return F.when(text.isNotNull(), F.reflect(normalizer, method, text, F.lit(False)))


def blank_urls(text: Column) -> Column:
    """Replace each URL, up to the next whitespace, with a space."""
    may_contain_url = text.contains("://") | text.contains("w.") | text.contains("W.")
    return F.when(may_contain_url, _replace_with_space(text, patterns.URL)).otherwise(
        text
    )


def blank_emails(text: Column) -> Column:
    """Replace each email address whose domain contains a dot with a space."""
    return F.when(
        text.contains("@"), F.regexp_replace(text, patterns.EMAIL, "$1 ")
    ).otherwise(text)


def count_emails(text: Column) -> Column:
    """Count the addresses that :func:`blank_emails` replaces."""
    return F.when(text.contains("@"), count_matches(text, patterns.EMAIL)).otherwise(0)


def blank_page_marks(text: Column) -> Column:
    """Replace each case file page marker, such as ``fls. 12`` or ``pg7``, with a space."""
    return _replace_with_space(text, patterns.PAGE_MARKER)


def blank_case_numbers(text: Column) -> Column:
    """Replace each case number, punctuated or as 20 digits, with a space."""
    return _replace_with_space(text, patterns.CASE_NUMBER)


def blank_dates(text: Column) -> Column:
    """Replace each date, such as ``1/2/24`` or ``5 de março de 2020``, with a space."""
    return _replace_with_space(text, patterns.DATE)


def blank_scan_noise(text: Column) -> Column:
    """In lowercase text, replace all but Latin letters, digits and underscores with spaces."""
    return _replace_with_space(text, patterns.OCR_NOISE)


def mend_broken_words(text: Column) -> Column:
    """Rejoin words that are hyphenated across a line break."""
    return F.regexp_replace(text, patterns.LINE_BREAK_HYPHEN, "")


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(
        F.when(
            ~text.rlike(patterns.PRINTABLE_LINE),
            _replace_with_space(text, f"[{patterns.SPACE}]+"),
        )
        .when(text.contains("  "), _replace_with_space(text, "  +"))
        .otherwise(text)
    )


def _replace_with_space(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, " ")


def _has_braces(trimmed: Column) -> Column:
    return trimmed.startswith("{") & trimmed.endswith("}")
