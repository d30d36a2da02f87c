"""Point-in-time features for an order's courier and restaurant, as of the minute the order was placed.

To avoid a self-join, each historical order emits a start and an end event, and each order to featurise emits a probe
event on the same timeline. The features are derived from the running totals at the probe. These totals are range
partitioned, so a hot key, such as a courier with very many orders, is spread across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.operators.ranking import running_totals
from doortime.session import TASK_ROWS, estimate_num_partitions
from doortime.sources.scratch import stage_and_measure

HISTORY_FIELDS = (
    "delivery_person_id",
    "restaurant_latitude",
    "restaurant_longitude",
    "order_date",
    "time_orderd",
)

# SQL expression for each entity's string key, which is null if the source fields are missing.
_ENTITY_KEYS = {
    "courier": "delivery_person_id",
    "restaurant": "concat(restaurant_latitude, ' ', restaurant_longitude)",
}
_ORDER_START_MINUTE = "unix_date(order_date) * 1440D + time_orderd"


def history_features(orders: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute each cleaned order's courier and restaurant history (count and mean ``y``) and restaurant queue length.

    Only orders with a non-null ``y`` contribute to the history. An order is visible from the minute after its start:
    it is open until ``y`` minutes have passed and completed afterwards, which prevents leakage from the order itself
    or from the future. Features are null when the order's start time or the corresponding entity key is missing.
    """
    entity_exprs = (f"{sql} AS {kind}" for kind, sql in _ENTITY_KEYS.items())
    starts_df = orders.selectExpr(
        f"struct({', '.join(key)}) AS own",
        f"{_ORDER_START_MINUTE} AS start",
        "y",
        *entity_exprs,
    )
    starts_df, stats = stage_and_measure(starts_df, "starts", n_rows="count(*)")
    # Each order expands to up to six events, so repartition first if a scan task would have too many to shuffle.
    n_events = 6 * stats["n_rows"]
    n_partitions = estimate_num_partitions(orders.sparkSession, n_events)
    partitioned_df = (
        starts_df.repartition(n_partitions, "own")
        if n_events > TASK_ROWS * starts_df.rdd.getNumPartitions()
        else starts_df
    )
    long_df = partitioned_df.unpivot(
        ["own", "start", "y"], list(_ENTITY_KEYS), "kind", "owner"
    ).dropna(subset=["start", "owner"])

    # Place end events half a minute before the first whole minute they apply to, so they never tie with a probe.
    end_minute = "start + ceil(least(greatest(y, 1), 1e15)) - 0.5D"
    probe_event = "struct(struct(start AS minute, 0 AS phase, own) AS value, 0L AS opened, 0L AS closed, 0D AS minutes)"
    start_event = "struct(struct(start AS minute, 1 AS phase, own) AS value, 1L AS opened, 0L AS closed, 0D AS minutes)"
    end_event = f"struct(struct({end_minute} AS minute, 1 AS phase, own) AS value, 0L AS opened, 1L AS closed, y AS minutes)"
    events_expr = f"IF(y IS NULL, array({probe_event}), array({probe_event}, {start_event}, {end_event}))"
    events_df = long_df.selectExpr("kind", "owner", f"inline({events_expr})")
    weights = {name: name for name in ("opened", "closed", "minutes")}
    probes_df = running_totals(events_df, ["kind", "owner"], weights, n_events).filter(
        "value.phase = 0"
    )

    feature_specs = {}
    for kind in _ENTITY_KEYS:
        feature_specs[f"{kind}_n"] = kind, "closed_before"
        feature_specs[f"{kind}_mean_y"] = (
            kind,
            "try_divide(minutes_before, closed_before)",
        )
    feature_specs["queue_length"] = "restaurant", "opened_before - closed_before"
    all_orders_df = probes_df.withColumn("own", F.col("value.own")).unionByName(
        starts_df.select("own"), allowMissingColumns=True
    )
    key_cols = (F.col("own")[name].alias(name) for name in key)
    feature_cols = (
        F.expr(f"IF(kind = '{kind}', {sql}, NULL) AS {name}")
        for name, (kind, sql) in feature_specs.items()
    )
    partial_df = all_orders_df.select(*key_cols, *feature_cols).repartition(
        estimate_num_partitions(orders.sparkSession, stats["n_rows"]), *key
    )
    return partial_df.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in feature_specs)
    )
