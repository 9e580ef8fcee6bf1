"""End-to-end jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per table
(``ventas``, ``cxc_documentos``, ``hojas``, ``tipos_cambio``).
"""
