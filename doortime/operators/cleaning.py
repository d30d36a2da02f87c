"""Parse raw order strings into typed columns and normalise all missing values to null.

Cleaning is stateless, so training, test and streaming data all use the same code path.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from doortime.functions import numbers, text
from doortime.schema import ORDER_FIELDS, RAW_TARGET
from doortime.sources.tables import dataframe_from_rows

RATING = "delivery_person_ratings"
COORDINATES = (
    "restaurant_latitude",
    "restaurant_longitude",
    "delivery_location_latitude",
    "delivery_location_longitude",
)
NUMBER_FIELDS = (
    "delivery_person_age",
    RATING,
    *COORDINATES,
    "vehicle_condition",
    "multiple_deliveries",
)
TIME_FIELDS = ("time_orderd", "time_order_picked")
DATE_FIELD = "order_date"
WEATHER = "weatherconditions"

_PARSED_FIELDS = (*NUMBER_FIELDS, *TIME_FIELDS, DATE_FIELD)
_MISSING, _UNREADABLE, _OUT_OF_RANGE, _KEPT, _FLIPPED = (
    f"{outcome}L" for outcome in range(5)
)


@dataclass(frozen=True)
class CleaningLimits:
    """Ratings above ``max_rating`` are invalid; coordinates nearer to 0 than ``min_coordinate`` are placeholders."""

    max_rating: float = 5.0
    min_coordinate: float = 1.0


DEFAULT_LIMITS = CleaningLimits()


def clean(orders: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """Cast and repair the order fields present in ``orders``, preserving other columns, column order and all rows.

    Fields that are already numeric or dates are not parsed again, so it is safe to rerun on cleaned data.
    """
    return _replace_columns(
        _cast_fields(orders),
        {name: _repair_field(name, limits) for name in ORDER_FIELDS},
    )


def with_target(orders: DataFrame) -> DataFrame:
    """Replace the raw target, such as '(min) 24', with a trailing column ``y`` in minutes, or null if invalid."""
    return _with_target_minutes(orders).withColumn(
        "y", F.expr(numbers.finite_or_null("y"))
    )


def filter_labelled(orders: DataFrame) -> DataFrame:
    """Return the raw orders that have a valid target, parsed into ``y``."""
    return _with_target_minutes(
        orders.filter(f"{numbers.is_finite(_target_minutes(orders))} IS TRUE")
    )


def filter_unlabelled(orders: DataFrame) -> DataFrame:
    """Return the raw orders that ``filter_labelled`` excludes, unchanged."""
    return orders.filter(f"{numbers.is_finite(_target_minutes(orders))} IS NOT TRUE")


def count_cleaning_outcomes(
    orders: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the missing, unparseable, out-of-range, kept and sign-flipped values of each raw field."""
    fields = [name for name in ORDER_FIELDS if name in orders.columns]
    parsed_fields = [name for name in fields if name in _PARSED_FIELDS]
    typed_df = _cast_fields(
        orders.selectExpr(
            *fields,
            *(f"{text.is_missing(name)} AS {name}_missing" for name in parsed_fields),
        )
    )
    # Few outcome combinations occur, so pack them into a single grouping key with one octal digit per field.
    packed_key = " | ".join(
        f"shiftleft({_cleaning_outcome(name, limits)}, {3 * i})"
        for i, name in enumerate(fields)
    )
    predicates = {
        "n_missing": f"= {_MISSING}",
        "n_unreadable": f"= {_UNREADABLE}",
        "n_out_of_range": f"= {_OUT_OF_RANGE}",
        "n_kept": f"IN ({_KEPT}, {_FLIPPED})",
        "n_sign_flipped": f"= {_FLIPPED}",
    }
    # Add a zero-count row so that every field appears in the output even when the input is empty.
    return (
        typed_df.groupBy(F.expr(f"{packed_key} AS outcomes"))
        .count()
        .unionByName(
            dataframe_from_rows(
                orders.sparkSession, [(0, 0)], "outcomes bigint, count bigint"
            )
        )
        .selectExpr(
            "*",
            f"posexplode(array({text.string_literals(fields)})) AS (position, field)",
        )
        .selectExpr(
            "field", "count", "shiftright(outcomes, 3 * position) & 7 AS outcome"
        )
        .groupBy("field")
        .agg(
            *(
                F.expr(f"sum(IF(outcome {predicate}, count, 0)) AS {name}")
                for name, predicate in predicates.items()
            )
        )
    )


def _cleaning_outcome(name: str, limits: CleaningLimits) -> str:
    if name not in _PARSED_FIELDS:
        return f"IF({name} IS NULL, {_MISSING}, {_KEPT})"
    is_unparseable = (
        f"{numbers.is_finite(name)} IS NOT TRUE"
        if name in NUMBER_FIELDS
        else f"{name} IS NULL"
    )
    cases = {f"{name}_missing": _MISSING, is_unparseable: _UNREADABLE}
    if name == RATING or name in COORDINATES:
        cases[f"{_repair_field(name, limits)} IS NULL"] = _OUT_OF_RANGE
        cases[f"{name} < 0"] = _FLIPPED
    return f"CASE {' '.join(f'WHEN {case} THEN {outcome}' for case, outcome in cases.items())} ELSE {_KEPT} END"


def _target_minutes(orders: DataFrame) -> str:
    if isinstance(orders.schema[RAW_TARGET].dataType, StringType):
        return text.to_number(f"replace({RAW_TARGET}, '(min)', '')")
    return f"CAST({RAW_TARGET} AS DOUBLE)"


def _with_target_minutes(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        f"* EXCEPT ({RAW_TARGET})", f"{_target_minutes(orders)} AS y"
    )


def _cast_fields(orders: DataFrame) -> DataFrame:
    """Cast each order field to its target type. Strings are trimmed in one projection and parsed in the next."""
    prep_exprs, parse_exprs = {}, {}
    for name in set(ORDER_FIELDS).intersection(orders.columns):
        is_string = isinstance(orders.schema[name].dataType, StringType)
        if name not in _PARSED_FIELDS:
            prep_exprs[name], parse_exprs[name] = text.trim_whitespace(
                f"CAST({name} AS STRING)"
            ), text.null_if_missing(name)
        elif not is_string:
            prep_exprs[name] = (
                f"CAST({name} AS {'DATE' if name == DATE_FIELD else 'DOUBLE'})"
            )
        elif name in NUMBER_FIELDS:
            parse_exprs[name] = text.to_number(name)
        else:
            prep_exprs[name] = text.trim_whitespace(name)
            parse_exprs[name] = (
                text.to_date(name)
                if name == DATE_FIELD
                else text.to_minute_of_day(name)
            )
    return _replace_columns(_replace_columns(orders, prep_exprs), parse_exprs)


def _repair_field(name: str, limits: CleaningLimits) -> str:
    if name == RATING:
        return f"IF({name} >= 0 AND {name} <= {numbers.double(limits.max_rating)}, {name}, NULL)"
    if name in COORDINATES:
        is_valid = f"abs({name}) >= {numbers.double(limits.min_coordinate)} AND {numbers.is_finite(name)}"
        return f"IF({is_valid}, abs({name}), NULL)"
    if name in NUMBER_FIELDS or name in TIME_FIELDS:
        return numbers.finite_or_null(name)
    if name == WEATHER:
        return text.strip_prefix(name, "conditions")
    return name


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the named columns, preserving column order. One projection per step lets the next reuse the result."""
    quoted = {name: text.identifier(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"{expressions.get(name, column)} AS {column}"
            for name, column in quoted.items()
        )
    )
