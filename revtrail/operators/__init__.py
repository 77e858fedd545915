"""DataFrame -> DataFrame operators over the ledger, schools and review history."""
