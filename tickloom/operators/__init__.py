"""DataFrame -> DataFrame operators over bar, feature, score and ledger tables."""
