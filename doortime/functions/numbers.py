"""Numeric expressions: finiteness checks, great-circle distance and number formatting."""

from collections.abc import Iterable

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088


def double(value: float) -> str:
    """Return ``value`` as a SQL double literal without loss of precision."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def double_array_literal(values: Iterable[float]) -> str:
    """Return ``values`` as a SQL array<double> literal."""
    return f"CAST(split('{' '.join(repr(float(value)) for value in values)}', ' ') AS ARRAY<DOUBLE>)"


def is_finite(number: str) -> str:
    """Return true for a finite number, null for null, and false for infinities and NaN (which Spark sorts highest)."""
    return f"(abs({number}) < CAST('Infinity' AS DOUBLE))"


def finite_or_null(number: str) -> str:
    return f"IF({is_finite(number)}, {number}, NULL)"


def log_bucket(number: str, buckets_per_doubling: int) -> str:
    """Return the index of the log-scale bucket containing ``number``; indices preserve the order of the values.

    Bucket boundaries are fixed, so a histogram can be built in the first pass, with no prior statistics on the data.
    """
    # The binary exponent of every finite nonzero double lies between -1100 and 1100.
    magnitude_bucket = (
        f"floor((least(log2(abs({number})), 1100) + 1100) * {buckets_per_doubling})"
    )
    return (
        f"IF({number} = 0, 0L, CAST(signum({number}) AS BIGINT) * {magnitude_bucket})"
    )


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the haversine distance between two points given in degrees; null if any coordinate is null."""
    half_chord_squared = (
        f"pow(sin((radians({lat_b}) - radians({lat_a})) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin((radians({lon_b}) - radians({lon_a})) / 2), 2)"
    )
    # Rounding can push the argument of asin just past 1 for antipodal points, which would give NaN.
    return f"{double(2 * EARTH_RADIUS_KM)} * nanvl(asin(sqrt(abs({half_chord_squared}))), pi() / 2)"


def format_integer(number: str) -> str:
    """Format ``number`` as an integer string, truncating toward zero, regardless of its magnitude."""
    return (
        f"CASE WHEN abs({number}) < 1e18 THEN CAST(CAST({number} AS BIGINT) AS STRING) "
        f"WHEN {number} IS NOT NULL THEN format_string('%.0f', {number}) END"
    )


def format_compact_number(number: str) -> str:
    """Format ``number`` with up to six significant digits and no trailing zeros: '1', '1.5', '2e+06'."""
    formatted = f"format_string('%.6g', {number})"
    return (
        f"CASE WHEN abs({number}) < 1e6 AND {number} = rint({number}) THEN CAST(CAST({number} AS INT) AS STRING) "
        rf"WHEN {number} IS NOT NULL THEN regexp_replace({formatted}, r'(?:(\.\d*[1-9])|\.)0*(?=e|$)', '$1') END"
    )
