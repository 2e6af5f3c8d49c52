"""Where data comes from and goes to: tables, API envelopes, raw records, the lake, the fetcher."""
