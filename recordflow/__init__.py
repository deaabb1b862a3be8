"""recordflow: citation and ledger record processing on Spark DataFrames.

The package turns raw citation exports into sparse key-value item tables,
counts and profiles the words, authors and tags of those items, and reads
fixed-width ledger files into exact account totals.  Every job is a chain of
DataFrame transforms, so Catalyst plans the scans, filters and shuffles.

Layout:
    functions/  column expressions (number parsing, word splitting, fields,
                CSV cells as Java regular expressions)
    sources/    table readers and writers, raw text files, CSV record parsing,
                tables that grow batch by batch for incremental jobs
    operators/  reusable multi-step transforms (latest versions, components,
                similarity join, blocked scans, exact selection, top-k)
    plans/      the jobs, one function per report or table
    streaming/  incremental and streaming forms of the load and count jobs

No job runs Python inside Spark tasks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
