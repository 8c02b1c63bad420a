"""Predict the reason for delays that were reported without one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions import labels
from skyledger.functions.clocks import MINUTES_PER_DAY, clock_minutes
from skyledger.functions.expressions import literal, named_columns
from skyledger.functions.labels import bucket_index
from skyledger.learning.training import DEPARTURE_HOUR, Classifier, record_model_metric
from skyledger.operators.lookups import join_lookup
from skyledger.operators.ordered import with_previous
from skyledger.operators.scratch import materialize
from skyledger.plans.versions import current_reports
from skyledger.schemas import DELAY_CAUSE_COLUMNS
from skyledger.warehouse.layout import Warehouse

_INPUT_COLUMNS = (
    "tail_num",
    "dest_code",
    "scheduled_dep_tm",
    "dep_delay_min",
    "arr_delay_min",
    "taxi_out_min",
    *DELAY_CAUSE_COLUMNS.values(),
    "cancelled",
)
_REASON_LABELS = f"array({', '.join(literal(cause) for cause in DELAY_CAUSE_COLUMNS)})"
# Hold out about 20% of flights as the test set.
_IS_HELD_OUT = f"hash(flight_raw_id) > {int(0.6 * 2**31)}"

# Causes are mostly recorded for long delays, so delay duration itself is not used as a feature.
_FEATURES = {
    "carrier": "carrier_code",
    "hour": DEPARTURE_HOUR,
    "taxi_out": f"string({bucket_index('taxi_out_min', 5, 0, 10)})",
    "inbound_share": f"string({bucket_index('inbound_delay * 100 / dep_delay_min', 25, 0, 8)})",
    "inbound_was_late": "string(inbound_delay > 0)",
    "airport_day": f"string({bucket_index('disrupted_pct', 5, 0, 10)})",
}


def _build_delay_features(flights: DataFrame) -> DataFrame:
    """Build features for delayed flights, including inbound delay and daily airport disruption."""
    join_keys = ["origin_code", "flight_dt"]
    disruption_rates = flights.groupBy(*join_keys).agg(
        *named_columns(
            disrupted_pct=f"100 * count_if({labels.IS_DISRUPTED}) / (count(*) + 10)"
        )
    )
    minute_of_day = clock_minutes("scheduled_dep_tm")
    local_minute = f"unix_date(flight_dt) * {MINUTES_PER_DAY}L + {minute_of_day}"
    current_flights = current_reports(flights, *_INPUT_COLUMNS)
    legs = current_flights.where("NOT cancelled").selectExpr(
        "*",
        f"coalesce({local_minute}, 0) AS minute",
        f"if(tail_num IS NULL OR {local_minute} IS NULL, flight_raw_id, NULL) AS untraceable",
        f"{labels.delay_reason()} AS reason",
    )
    delayed_flights = with_previous(
        legs,
        keys=["tail_num", "untraceable"],
        order=["minute", "flight_raw_id"],
        slice_by="floor(minute / 60)",
        carry=["dest_code", "arr_delay_min"],
    ).where(f"{labels.IS_DELAYED} AND reason IS NOT NULL")
    inbound_delay = "if(previous.dest_code = origin_code, previous.arr_delay_min, NULL)"
    return (
        join_lookup(
            delayed_flights, materialize(disruption_rates, "airport_days"), join_keys
        )
        .selectExpr("*", f"{inbound_delay} AS inbound_delay")
        .select(
            "flight_raw_id",
            "dep_delay_min",
            *named_columns(
                label=f"int(array_position({_REASON_LABELS}, reason)) - 1",
                is_held_out=_IS_HELD_OUT,
            ),
            *named_columns(**_FEATURES),
        )
    )


def predict_delay_reasons(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Predict the most likely cause and its probability for current reports labelled ``UNKNOWN``.

    The model is trained on delays with a recorded cause. Its holdout accuracy is recorded against a
    majority-class baseline.
    """
    features_df = materialize(_build_delay_features(flights), "delay_clues")
    model = Classifier(warehouse, "delay_reason", list(_FEATURES))
    model.fit(features_df.where("label >= 0 AND NOT is_held_out"))
    predictions = model.score(features_df).selectExpr(
        "*",
        "array_max(chances) AS confidence",
        "int(array_position(chances, confidence)) - 1 AS guess",
    )
    accuracy = (
        predictions.where("label >= 0 AND is_held_out")
        .groupBy("label")
        .agg(*named_columns(flights="count(*)", hits="count_if(guess = label)"))
        .selectExpr(
            "sum(hits) / sum(flights) AS value",
            "max(flights) / sum(flights) AS baseline",
        )
        .first()
    )
    record_model_metric(warehouse, model.name, "accuracy", **accuracy.asDict())
    return predictions.where("label < 0").selectExpr(
        "flight_raw_id",
        "dep_delay_min",
        f"{_REASON_LABELS}[guess] AS proposed_reason",
        "confidence",
    )
