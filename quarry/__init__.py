"""quarry: batch and streaming analytics for sales, books, films, weather, web traffic,
access logs, SQL insert scripts and synthetic user snapshots, written as Spark DataFrame jobs.

Layout:
    sources    explicit-schema readers and writers (tables, CSV, lookups, access logs,
               insert scripts, dated snapshot folders)
    functions  column expressions shared by the operators (character maps, seeded draws,
               Fernet tokens, integer literals, log fields, dense indexes)
    operators  DataFrame-in, DataFrame-out transformations, one module per domain
    plans      whole jobs and the (spark, root) entry points that run them over a folder
               of tables
    streaming  Structured Streaming versions of the traffic and access-log reports
"""

__version__ = "0.1.0"
