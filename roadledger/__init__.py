"""roadledger: a Spark engine for a parcel and freight trucking warehouse.

It turns report exports and API dumps into typed tables, merges them with
change detection and a field-level audit trail, prices vehicle shifts
against rate cards, prepares billing batches and builds the operations,
fleet and workforce reports, all as DataFrame functions.
"""
