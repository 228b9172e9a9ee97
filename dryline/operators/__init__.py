"""Spark jobs of the plant: access scope, listings, catalogue, reports, phase clocks,
telemetry, the deadband fold, rule evaluation, device control, change requests, the run
lifecycle replay, the event log, snapshots and upkeep, plus order-dependent helpers.
"""
