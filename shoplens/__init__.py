"""shoplens: clickstream funnel and growth diagnostics on Apache Spark.

The package turns raw e-commerce event feeds into a clean, month-partitioned
event store, then builds activity, revenue and view -> cart -> purchase
session-funnel tables for any segmentation, compares two periods to show
which segments drove growth, ranks them, profiles data quality and exports
dashboard files.  Everything is expressed with DataFrame operators so that
Catalyst plans it and the same code runs on a laptop or a large cluster.

Layout:
    functions/  column expressions (cleaning rules, rounding, price bands)
    sources/    readers and writers (raw feeds, clean store, marts, CSV)
    operators/  DataFrame -> DataFrame building blocks
    plans/      the named tables and jobs, composed from operators
    streaming/  Structured Streaming versions of the cleaning and KPI jobs
"""

__version__ = "0.1.0"
