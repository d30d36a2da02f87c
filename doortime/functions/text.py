"""Parse raw string fields into typed values. Malformed input yields null, even in ANSI mode."""

from collections.abc import Iterable

from doortime.functions.hints import without_codegen

# Characters with the Unicode White_Space property, and the equivalent regex character class.
WHITE_SPACE = "".join(
    map(
        chr,
        (
            *range(9, 14),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
SPACE_PATTERN = r"\p{IsWhite_Space}"

# Placeholder strings that cleaning treats as missing values.
MISSING_LITERALS = ("", "NaN", "nan", "None", "conditions NaN")
# The subset that the source system writes for a field it did not log; used by the missing-value reports.
ABSENT_LITERALS = ("", "NaN", "conditions NaN")

# Accepted formats for numbers, day-month-year dates and times of day.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?"
DATE_PATTERN = r"[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}"
TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-9]{2})?"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. '$' is octal-escaped so that Spark does not substitute '${...}'."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\044") + "'"
    )


def string_literals(texts: Iterable[str]) -> str:
    """Return ``texts`` as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, texts))


def identifier(name: str) -> str:
    """Backtick-quote a column name so that spaces, dots and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``.

    ``trim`` only removes spaces but is several times faster, so it is used when it leaves visible ASCII at both ends.
    """
    trimmed = f"trim({text})"
    return f"IF({_ends_in_ascii_range(trimmed, '!', '}')}, {trimmed}, {_trim_unicode(text)})"


def trim_or_empty(text: str) -> str:
    """Trim ``text`` and replace null with ''. Order IDs are compared and written in this normalized form."""
    return f"coalesce({trim_whitespace(text)}, '')"


def is_absent(text: str) -> str:
    """Check whether the source system omitted this raw field."""
    return f"({trim_or_empty(text)} IN ({string_literals(ABSENT_LITERALS)}))"


def is_missing(text: str) -> str:
    """Check whether cleaning treats this raw field as missing."""
    return f"({trim_or_empty(text)} IN ({string_literals(MISSING_LITERALS)}))"


def null_if_missing(trimmed_text: str) -> str:
    return f"IF({trimmed_text} IN ({string_literals(MISSING_LITERALS)}), NULL, {trimmed_text})"


def to_number(text: str) -> str:
    """Parse raw ``text`` as a double if it matches ``DECIMAL_PATTERN`` after trimming.

    A plain cast also accepts '2d', '4.5f', 'NaN' and '0x1p3'. It is safe for text that has no 'x' and starts and
    ends with a digit, sign or decimal point, so typical values take a fast path that skips the regex.
    """
    trimmed = f"trim({text})"
    is_safe_to_cast = f"{_ends_in_ascii_range(trimmed, '+', '9')} AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    matched = f"regexp_substr({_trim_unicode(text)}, r'^{DECIMAL_PATTERN}\\z')"
    return f"try_cast(IF({is_safe_to_cast}, {trimmed}, {matched}) AS DOUBLE)"


def to_date(trimmed_text: str) -> str:
    """Parse a day-month-year string as a date; null for any other format or an invalid date."""
    day, month, year = (
        _split_part(trimmed_text, "-", position) for position in (1, 2, -1)
    )
    return _if_matches(
        trimmed_text,
        DATE_PATTERN,
        f"try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE)",
    )


def to_minute_of_day(trimmed_text: str) -> str:
    """Parse 'H:MM' or 'HH:MM' as minutes since midnight, ignoring optional seconds."""
    hour, minute = (
        f"CAST({_split_part(trimmed_text, ':', position)} AS INT)"
        for position in (1, 2)
    )
    return _if_matches(trimmed_text, TIME_PATTERN, f"{hour} * 60D + {minute}")


def strip_prefix(trimmed_text: str, prefix: str) -> str:
    """Remove one leading ``prefix``, and the whitespace that must follow it, from ``trimmed_text``."""
    has_one_space = f"{trimmed_text} >= {literal(f'{prefix} !')} AND {trimmed_text} < {literal(f'{prefix} ~')}"
    stripped = f"regexp_replace({trimmed_text}, r'^\\Q{prefix}\\E{SPACE_PATTERN}+', '')"
    return f"IF({has_one_space}, substr({trimmed_text}, {len(prefix) + 2}), {stripped})"


def _trim_unicode(text: str) -> str:
    return without_codegen(f"btrim({text}, {literal(WHITE_SPACE)})")


def _ends_in_ascii_range(text: str, low: str, high: str) -> str:
    """Check whether the first and last characters are in an ASCII range, comparing bytes without decoding."""
    last_byte = f"substr(CAST({text} AS BINARY), -1)"
    first_in_range = (
        f"{text} >= {literal(low)} AND {text} < {literal(chr(ord(high) + 1))}"
    )
    return f"{first_in_range} AND {last_byte} >= X'{ord(low):x}' AND {last_byte} <= X'{ord(high):x}'"


def _split_part(text: str, separator: str, position: int) -> str:
    """Split ``text`` on ``separator`` and return the part at the 1-based ``position``, or the last part for -1."""
    substring = f"substring_index({text}, '{separator}', {position})"
    return (
        substring
        if abs(position) == 1
        else f"substring_index({substring}, '{separator}', -1)"
    )


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"IF({text} RLIKE r'^{pattern}\\z', {value}, NULL)"
