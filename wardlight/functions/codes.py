"""Measurement codes, labels, plausibility caps and normal ranges.

These are the clinical constants the risk features are defined by.  They are plain
data so a site can pass its own versions to the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Laboratory item codes -> (label, plausibility cap).  A value strictly above the
# cap is an entry error and becomes null.
LAB_CODES: dict[int, tuple[str, float]] = {
    50868: ("aniongap", 10000.0),
    50862: ("albumin", 10.0),
    50885: ("bilirubin", 150.0),
    50912: ("creatinine", 150.0),
    50809: ("glucose", 10000.0),
    50931: ("glucose", 10000.0),
    50810: ("hematocrit", 100.0),
    51221: ("hematocrit", 100.0),
    50811: ("hemoglobin", 50.0),
    51222: ("hemoglobin", 50.0),
    50813: ("lactate", 50.0),
    51265: ("platelet", 10000.0),
    50824: ("sodium", 200.0),
    50983: ("sodium", 200.0),
    51006: ("bun", 300.0),
    51300: ("wbc", 1000.0),
    51301: ("wbc", 1000.0),
}

# Wide lab columns, in output order.
LAB_LABELS: list[str] = [
    "aniongap", "albumin", "bilirubin", "creatinine", "glucose", "hematocrit",
    "hemoglobin", "lactate", "platelet", "sodium", "bun", "wbc",
]

# Bedside chart codes -> (label, unit kind).  Fahrenheit readings are converted to
# Celsius; caps: Fahrenheit >= 120 and Celsius >= 50 are null, others > 500.
VITAL_CODES: dict[int, tuple[str, str]] = {
    223761: ("temperature", "fahrenheit"),
    678: ("temperature", "fahrenheit"),
    223762: ("temperature", "celsius"),
    676: ("temperature", "celsius"),
    211: ("heartrate", "plain"),
    220045: ("heartrate", "plain"),
    220179: ("systolic_bp", "plain"),
    220052: ("mean_arterial_pressure", "plain"),
}
FAHRENHEIT_CAP = 120.0
CELSIUS_CAP = 50.0
PLAIN_VITAL_CAP = 500.0

# Wide vital columns, in output order.
VITAL_LABELS: list[str] = ["temperature", "heartrate", "systolic_bp", "mean_arterial_pressure"]

# Normal ranges [lo, hi] of each measurement used by the range scaling.
NORMAL_RANGES: dict[str, tuple[float, float]] = {
    "aniongap": (3.0, 10.0),
    "albumin": (3.5, 5.5),
    "bilirubin": (0.3, 1.2),
    "creatinine": (0.7, 1.3),
    "glucose": (100.0, 200.0),
    "hematocrit": (36.0, 51.0),
    "hemoglobin": (12.0, 17.0),
    "lactate": (6.0, 16.0),
    "platelet": (150.0, 350.0),
    "sodium": (136.0, 145.0),
    "bun": (8.0, 20.0),
    "wbc": (4.0, 10.0),
    "temperature": (36.0, 37.2),
    "heartrate": (50.0, 100.0),
    "systolic_bp": (90.0, 120.0),
    "mean_arterial_pressure": (60.0, 100.0),
}

# Diagnosis fragments flagging chronic conditions (case-sensitive substring match).
CHRONIC_FLAGS: dict[str, list[str]] = {
    "cirrhosis": ["CIRR"],
    "hiv": ["HIV"],
    "immuno_def": ["IMMUN"],
    "hep_fail": ["HEPATIC FAILURE"],
    "blood_cncr": ["LEUKEMIA", "LYMPHOMA", "MYELOMA"],
    "metastatic_cncr": ["METAS"],
}

# Note categories gathered as echo / ECG reports (exact, case-sensitive).
ECHO_ECG_CATEGORIES: list[str] = ["ECHO", "ECG"]

# Categorical admission fields one-hot encoded, in field-index order.
ENCODED_FIELDS: list[str] = ["admission_type", "first_careunit", "insurance", "relig", "marital"]


def lab_code_table(spark: SparkSession, codes: dict[int, tuple[str, float]] = LAB_CODES) -> DataFrame:
    """The lab code dictionary as a small DataFrame (itemid, label, cap)."""
    schema = T.StructType([
        T.StructField("itemid", T.IntegerType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("cap", T.DoubleType(), False),
    ])
    return spark.createDataFrame([(k, v[0], float(v[1])) for k, v in codes.items()], schema)


def vital_code_table(spark: SparkSession, codes: dict[int, tuple[str, str]] = VITAL_CODES) -> DataFrame:
    """The vital code dictionary as a small DataFrame (itemid, label, unit_kind)."""
    schema = T.StructType([
        T.StructField("itemid", T.IntegerType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("unit_kind", T.StringType(), False),
    ])
    return spark.createDataFrame([(k, v[0], v[1]) for k, v in codes.items()], schema)
