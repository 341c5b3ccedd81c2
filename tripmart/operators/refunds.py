"""Staged trips whose fare a later row took back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import cleaning


def reversed_trips(raw_common: DataFrame) -> DataFrame:
    """Staged trips with a raw row of the same trip that holds exactly the negative of their fare.

    Staging drops rows with a negative fare and keeps the charge they take back. Fares are compared
    in double, as delivered. Refunds are reduced to distinct fares per trip inside each task first,
    so repeated rows neither add rows nor pile up in one task. Returns ``trip_id``, ``year``,
    ``month``, ``fare_amount`` and ``revenue`` as staged; null fares take nothing back.
    """
    staged = cleaning.dedup_by_key(cleaning.valid_in_period(raw_common))
    rows = cleaning.coerce_timestamps(raw_common).where("fare_amount < 0")
    refunds = cleaning.with_trip_id(rows).select("trip_id", (-F.col("fare_amount")).alias("fare_amount")).distinct()
    charged = staged.join(refunds, ["trip_id", "fare_amount"], "left_semi")
    return cleaning.project_staging(cleaning.enrich(charged)).select("trip_id", "year", "month", "fare_amount", "revenue")
