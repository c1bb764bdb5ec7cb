"""The table jobs and reports of the student-flow lake.

Each module offers DataFrame -> DataFrame jobs, plus report functions taking
``(spark, source_dir)`` that read the raw input tables (``geo_responses``, ``flow_sheet_rows``,
``portal_pages``) stored as Parquet under ``source_dir`` and return a DataFrame.
"""
