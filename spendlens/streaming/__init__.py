"""Structured Streaming jobs that keep the ledger and per-account results current."""
