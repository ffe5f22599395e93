"""The jobs: each is a DataFrame function plus a ``*_job(spark, folder)``
entry point that reads the exports it needs from a folder of Parquet tables."""
