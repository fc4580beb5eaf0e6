"""Batch jobs and reports.

Each job takes a SparkSession and the directory of input tables, and returns its result as a
DataFrame. Jobs that write output also take ``output_dir``.
"""
