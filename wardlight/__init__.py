"""wardlight: intensive-care mortality-risk analytics on Spark.

The package turns hospital admission, laboratory, bedside-chart and clinical-note
tables into an eligible intensive-care cohort, time-windowed wide feature tables,
forward-filled patient-day panels, note topics, trained mortality classifiers,
evaluation reports and a ward extract.  Every step is a lazy DataFrame
transformation, so the same code runs in local mode and on a cluster.

Layout:
    sources     declared schemas, table readers and writers
    functions   column-expression helpers (calendar arithmetic, codes, text, hashing)
    operators   the analytic building blocks, each taking and returning DataFrames
    plans       whole jobs that read a folder of tables and compose the operators
    streaming   the continuously maintained daily vital-sign maxima
"""

__version__ = "0.1.0"
