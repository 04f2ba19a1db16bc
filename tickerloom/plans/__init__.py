"""The desk's batch jobs: they read the input tables, apply operators and publish the results.

Every job is a function of a session and the folder of input tables, and returns its result. Jobs
that write take an `out_dir`; without one they write to scratch space, which suits a trial run.
The `.sql` file beside a job states its result in plain DuckDB SQL, for the tests to compare with.
"""
