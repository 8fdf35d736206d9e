"""Declared schemas of the raw electronic-record extracts.

Reading with a declared schema avoids a schema-inference pass over the files and
fails fast when an extract changes shape.  Timestamps are local wall-clock times
without a zone, so they are read as ``TIMESTAMP_NTZ`` and never shifted.
"""

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()

PATIENTS = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("dob", _NTZ),
    T.StructField("dod", _NTZ),
    T.StructField("expire_flag", T.IntegerType()),
])

ADMISSIONS = T.StructType([
    T.StructField("hadm_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("admittime", _NTZ),
    T.StructField("dischtime", _NTZ),
    T.StructField("deathtime", _NTZ),
    T.StructField("admission_type", T.StringType()),
    T.StructField("insurance", T.StringType()),
    T.StructField("religion", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("diagnosis", T.StringType()),
    T.StructField("hospital_expire_flag", T.IntegerType()),
])

ICUSTAYS = T.StructType([
    T.StructField("icustay_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("dbsource", T.StringType()),
    T.StructField("first_careunit", T.StringType()),
    T.StructField("last_careunit", T.StringType()),
    T.StructField("intime", _NTZ),
    T.StructField("outtime", _NTZ),
    T.StructField("los", T.DoubleType()),
])

LABEVENTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("charttime", _NTZ),
    T.StructField("value", T.StringType()),
    T.StructField("valuenum", T.DoubleType()),
    T.StructField("valueuom", T.StringType()),
    T.StructField("flag", T.StringType()),
])

CHARTEVENTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("icustay_id", T.LongType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("charttime", _NTZ),
    T.StructField("storetime", _NTZ),
    T.StructField("value", T.StringType()),
    T.StructField("valuenum", T.DoubleType()),
    T.StructField("valueuom", T.StringType()),
    T.StructField("error", T.IntegerType()),
])

NOTEEVENTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("chartdate", T.DateType()),
    T.StructField("charttime", _NTZ),
    T.StructField("storetime", _NTZ),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("iserror", T.StringType()),
    T.StructField("text", T.StringType()),
])

D_ITEMS = T.StructType([
    T.StructField("itemid", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("linksto", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unitname", T.StringType()),
])

SCHEMAS = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": ICUSTAYS,
    "labevents": LABEVENTS,
    "chartevents": CHARTEVENTS,
    "noteevents": NOTEEVENTS,
    "d_items": D_ITEMS,
}
