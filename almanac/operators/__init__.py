"""DataFrame-to-DataFrame jobs. Inputs and outputs are DataFrames; no I/O here."""
