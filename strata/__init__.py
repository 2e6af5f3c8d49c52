"""strata: a daily flight-feed lake and its reports, built on PySpark DataFrames.

Subpackages: ``operators`` (generic DataFrame operators), ``functions``
(typed JSON reads), ``sources`` (tables, API envelopes, raw records, the
lake, the API fetcher), ``plans`` (the feed's reports and jobs) and
``streaming`` (Structured Streaming jobs).
"""
