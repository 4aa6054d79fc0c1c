"""Warehouse and mart builders, the refresh, the six-step build with its run
log, analyst queries and models, composed from the generic operators."""
