"""The analyses, one package per subject.

In each package the ``reports`` only read, the ``jobs`` also write outputs, and ``sql`` restates
both in DuckDB's SQL for the tests. Reports and jobs take a session and the folder of source
tables; the other modules hold the DataFrame steps that they share.
"""
