"""Sources: the inbox listing, its line bytes, the ledger and the lookups."""
