"""Batch jobs that fill and maintain the lake.

A job takes a session, the landing folder and `lake_dir`, writes its tables and returns what it stored. Without
`lake_dir` it is a trial run into a new lake in the session's shared folder. Every job can be run again safely.
"""
