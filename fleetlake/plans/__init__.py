"""Jobs over a folder of extracts: each function takes a session and the folder.

Every job reads the extracts it needs, builds one DataFrame plan from the
operators and returns it; jobs that publish a table write it first and return
it as read back. Reference SQL for DuckDB, where a job's result can be stated
in SQL, sits beside the job as a constant named after what it computes.
"""
