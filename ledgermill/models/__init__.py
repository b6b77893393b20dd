"""Models trained on ledger data: name matching, colour marks, sheet layouts and revenue."""
