"""DataFrame operators over unified statement lines and the ledger."""
