"""Enrich rows with attributes from the vehicle dimension table."""

from pyspark.sql import DataFrame

UNKNOWN = "unknown"


def with_model(df: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add `model_name`, defaulting to `unknown` if the vehicle is not registered or has no model.

    The vehicle table grows with the fleet and is not broadcast. Aggregate per vehicle first, so that a
    high-volume `vin` does not skew the join.
    """
    return df.join(vehicles.select("vin", "model_name"), "vin", "left").fillna(
        {"model_name": UNKNOWN}
    )
