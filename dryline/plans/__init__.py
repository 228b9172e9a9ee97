"""Query plans: functions of (spark, location) that return the library's reports."""
