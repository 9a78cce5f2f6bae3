"""Report plans: the gold reports and the further analyses built on the same tables."""
