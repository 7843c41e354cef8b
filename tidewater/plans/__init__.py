"""Ready-made analyses over the business tables.

Each public ``*`` function of the form ``name(spark, table_dir, ...)`` loads what it needs
from ``table_dir`` (a folder of Parquet tables) and returns an unevaluated DataFrame; the
lower-level functions take DataFrames so they serve batch and stream inputs alike.
"""
