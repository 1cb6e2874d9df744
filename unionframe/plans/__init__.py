"""The jobs, one subpackage per area of work.

Each job has a DataFrame-level function (inputs in, result out) and a
``run_<job>(spark, tables_dir)`` entry point that reads the delivered tables
from ``tables_dir``.  Where a job's result can be stated in SQL, a
``<job>.sql`` file beside it states it in DuckDB's dialect.
"""
