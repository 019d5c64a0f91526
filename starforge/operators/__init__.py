"""DataFrame-to-DataFrame building blocks.

- ``columns``: projection, renaming, casting, row filters, sparse-column drops.
- ``validate``: dictionary validation (bounded IN tests, semi joins beyond).
- ``dedupe``: aggregation, pivots, de-duplication, repeats and set operators.
- ``joins``: size-checked enrichment and the star join.
- ``sample``: content-keyed, partition-independent samples.
- ``profile``: missing-value profiles, column summaries, table shapes.
- ``quality``: cleaning funnels and star-schema checks.
- ``scan``: running maxima over ordered rows, chunked for parallelism.
"""
