"""Jobs composed from the operators: cleaning, star-schema builds, checks and analyses.

Functions named ``run_<name>(spark, data_dir)`` read the input tables of one data
folder and return the job's result as a DataFrame; everything else takes and
returns DataFrames.

- ``arrivals``: typing and validation of arrival forms, the fact, the date dimension.
- ``demographics``, ``countries``, ``airports``, ``dictionaries``: the other dimensions.
- ``star``: all eight star tables together, their checks, funnels and the star join.
- ``refresh``: the idempotent monthly run.
- ``warehouse``: loads into catalog tables or an external database.
- ``analyses``, ``records``, ``exploration``, ``approximate``, ``climate``, ``models``:
  questions answered from the tables, profiles and samples, repeats and
  corrections, sketches, clusters and learned models.
- ``reference_sql``: the DuckDB statements (``*.sql`` beside the modules) that
  state what many jobs return, for tests.
"""
