"""Reading the plant's tables with their declared schemas, and writing job outputs as
new snapshots or idempotent appends.
"""
