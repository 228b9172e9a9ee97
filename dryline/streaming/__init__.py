"""Continuous telemetry jobs over landing broker messages, with exact late-message
handling and versioned state in the checkpoint folder.
"""
