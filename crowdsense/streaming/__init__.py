"""Structured Streaming jobs. Each takes its source, its output folder and a
checkpoint folder, and returns the started query; with the default trigger
it drains the input and stops, so re-running it resumes where it stopped.

Stateless jobs (alerts, points, notices) never drop a late report. Jobs that
keep per-drone state hold one row per drone, whatever the data volume.
"""
