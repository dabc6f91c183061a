"""Jobs: each public function builds one report or table.

Every job has two layers: a function over DataFrames (used by tests with
small hand-built rows) and a function ``(spark, root)`` that reads the
tables under ``root`` and runs it.
"""
