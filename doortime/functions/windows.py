"""Window clauses for transformations with optional partition keys."""

from collections.abc import Sequence


def over_clause(
    keys: Sequence[str], order_by: Sequence[str] = (), until: str = "CURRENT ROW"
) -> str:
    """Build an ``OVER`` clause spanning the whole partition or, with ``order_by``, its first row through ``until``."""
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ordered_frame = (
        f" ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {until}"
        if order_by
        else ""
    )
    return f"OVER ({partition}{ordered_frame})"
