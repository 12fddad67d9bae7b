"""spendlens: spending analytics over bank-statement ledgers on Apache Spark.

The package turns raw statement lines (two export layouts, every field as
text) into a typed, labelled ledger and answers spending questions over it:
cash flow, daily and category spending, budget variance, small recurring
charges, ranked transactions and landing checks.  Every operator takes and
returns Spark DataFrames and is written with built-in Spark expressions so
that Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
