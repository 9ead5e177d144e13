"""Stock jobs: bin balances, inventory health, reconciliation and slotting."""
