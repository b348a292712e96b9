"""Prebuilt jobs that run on a directory of Parquet tables and also serve as usage examples.

Each job takes a SparkSession and ``data_dir`` and returns a DataFrame. Jobs that write output also
take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
