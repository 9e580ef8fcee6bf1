"""Sales and receivables analytics on Spark.

The package turns raw sales exports and accounts-receivable workbooks into
typed tables and computes the reports a commercial team reads every day:
currency-converted sales KPIs and salesperson rankings, year-versus-year
comparisons, period by product-line heatmaps with year-over-year growth, and
receivables aging by risk bucket, debtor and salesperson.

Layout:

* ``functions``  -- column expressions (parsing, cleaning, labels, buckets).
* ``operators``  -- lazy ``DataFrame -> DataFrame`` building blocks.
* ``sources``    -- readers for landed tables, staged sheet rows and raw files.
* ``sinks``      -- writers for report tables and spreadsheet exports.
* ``plans``      -- end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming``  -- incremental ingestion and continuously updated reports.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's UDF code by value, so executors need not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
