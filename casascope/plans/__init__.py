"""Jobs: each function takes a session and the folder holding the input tables
and returns the DataFrame of one query, writing its outputs where the job has
any. They compose the operators; no job hand-schedules what Catalyst plans."""
