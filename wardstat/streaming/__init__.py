"""Structured Streaming jobs over report files as they arrive.

Each job reads new files from a folder (in arrival order), keeps its progress in a
checkpoint under its work folder and writes its sink there too, so a stopped job
restarts where it left off without losing or repeating rows. ``run_*`` functions
process what has arrived (``Trigger.AvailableNow``) and return the job's current
result; ``start_*`` functions return the running query for a continuous deployment.
"""
