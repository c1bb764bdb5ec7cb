"""edulake: a Spark-native data lake and profiling toolkit for higher-education student-flow data.

The package turns raw inputs (geography feed responses, portal pages, spreadsheet rows) into
bronze, silver and gold Parquet tables and profiles the fact table with distributed Spark jobs.

Subpackages:
    functions  column-level helpers (cell typing, rounding and display formatting)
    operators  reusable DataFrame -> DataFrame operators (transforms, exploration, statistics,
               sketches, graph components)
    sources    readers and parsers for raw inputs (JSON feed, HTML pages, archives, workbooks,
               HTTP fetch) and the Parquet lake (write, register, report)
    plans      the table jobs and reports of the student-flow lake
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
