"""End-to-end jobs over a checklist dataset folder.

Each job is a function ``(spark, folder) -> DataFrame``: it reads the
dataset's tables from ``folder``, runs one pipeline of operators and, where
the job's purpose is to produce files, writes them under the session's shared
checkpoint folder before returning the result rows.
"""
