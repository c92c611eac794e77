"""End-to-end queries and jobs over a folder of tables.

Every public function here takes ``(spark, tables_dir)`` plus keyword
parameters and returns a DataFrame; they only declare plans, except where a
job must write (and read back) a table.
"""
