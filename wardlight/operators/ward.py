"""Demonstration ward extract: a seeded draw of risky and calm stays, re-based dates.

A draw with replacement of n stays from a stratum is n independent arg-min
picks: draw i takes the stay with the smallest seeded hash of (i, stay).  Each
pick is uniform over the stratum, picks are independent, and every pick is a
distributed ``min_by`` aggregate (partial aggregation on the map side), so no
stratum is ever collected or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.hashing import mixed_hash

RISK_THRESHOLD = 0.5
RISKY_DRAWS = 8
CALM_DRAWS = 72
WARD_SEED = 18
WARD_END_DATE = "2018-10-31"


def draw_with_replacement(stays: DataFrame, n: int, seed: int, key: str = "icustay_id") -> DataFrame:
    """``n`` uniform draws with replacement from the distinct keys of ``stays``: (draw, key)."""
    if n <= 0:
        return stays.select(F.lit(0).alias("draw"), key).limit(0)
    d = stays.select(key).distinct().select(key, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("draw"))
    return d.groupBy("draw").agg(F.min_by(key, mixed_hash(seed, "draw", key)).alias(key))


def ward_sample(daily_risk: DataFrame, seed: int = WARD_SEED, risky: int = RISKY_DRAWS, calm: int = CALM_DRAWS,
                threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Every daily row of the drawn distinct stays plus ``max_days``, the stay's last day number."""
    per_stay = daily_risk.groupBy("icustay_id").agg(
        F.max(F.when(F.col("mortality_risk") >= threshold, 1).otherwise(0)).alias("any_risky"),
        F.max(F.when(F.col("mortality_risk") < threshold, 1).otherwise(0)).alias("any_calm"))
    risky_draws = draw_with_replacement(per_stay.filter(F.col("any_risky") == 1), risky, seed)
    calm_draws = draw_with_replacement(per_stay.filter(F.col("any_calm") == 1), calm, seed + 1)
    drawn = risky_draws.select("icustay_id").unionByName(calm_draws.select("icustay_id")).distinct()
    rows = daily_risk.join(F.broadcast(drawn), "icustay_id", "left_semi")  # at most risky + calm keys
    w = Window.partitionBy("icustay_id")
    return rows.select("subject_id", "hadm_id", "icustay_id", "day_n", "dos", "mortality_risk",
                       F.max("day_n").over(w).cast("int").alias("max_days"))


def ward_rebased(sample: DataFrame, end_date: str = WARD_END_DATE) -> DataFrame:
    """``new_dos`` = end_date - (max_days - day_n) days: every stay ends on ``end_date``."""
    return sample.withColumn("new_dos", F.date_sub(F.to_date(F.lit(end_date)), F.col("max_days") - F.col("day_n")))
