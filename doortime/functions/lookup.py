"""String lookups in literal arrays embedded in the query plan."""

from collections.abc import Sequence

from doortime.functions.text import string_literals

# Up to this size, a linear scan is faster than binary search.
_MAX_LINEAR_SCAN_SIZE = 64


def binary_search_floor(sorted_values: Sequence[str], text: str) -> str:
    """Binary-search ``sorted_values`` (ascending) for the index of the last value <= ``text``; 0 if there is none."""
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(sorted_values).bit_length()))
    )
    can_advance = (
        f"get(array({string_literals(sorted_values)}), _index + _step) <= {text}"
    )
    return f"aggregate(array({steps}), 0, (_index, _step) -> IF({can_advance}, _index + _step, _index))"


def sorted_position(sorted_values: Sequence[str], text: str) -> str:
    """Return the 1-based position of ``text`` in ``sorted_values`` (ascending); 0 if not found, null for null input."""
    array_expr = f"CAST(array({string_literals(sorted_values)}) AS ARRAY<STRING>)"
    if len(sorted_values) <= _MAX_LINEAR_SCAN_SIZE:
        return f"CAST(array_position({array_expr}, {text}) AS INT)"
    position = f"CAST(get({array_expr}, _found) = {text} AS INT) * (_found + 1)"
    return f"transform(array({binary_search_floor(sorted_values, text)}), _found -> {position})[0]"
