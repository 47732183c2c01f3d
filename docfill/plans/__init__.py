"""Query plans over DataFrames: the ledger views, the top-up and payment
invoice feeds, the wallet directory and the combined invoice collection."""
