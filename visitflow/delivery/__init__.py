"""Report delivery: validate rows, encode them as JSON, post them and analyse the receipts."""
