"""Structured Streaming jobs over extract files as they land.

Every job keeps its progress and state in a checkpoint folder, so a stop and
restart at any point resumes where it left off: no input file is read twice
and no result row is written twice.
"""
