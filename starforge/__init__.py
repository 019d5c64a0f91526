"""starforge: turn raw traveller-arrival files and their side sources into a
checked star schema with Spark DataFrames.

Subpackages:

- ``functions``: Column-to-Column helpers (dates, codes, percentages).
- ``operators``: DataFrame-to-DataFrame building blocks (projection, validation,
  de-duplication, profiling, data-quality checks, sampling, joins).
- ``sources``: readers, sinks and warehouse loads.
- ``plans``: the cleaning, modelling and analysis jobs composed from operators.
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
