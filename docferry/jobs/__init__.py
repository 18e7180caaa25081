"""Ready-made jobs over a database of server reports, customers and typed records.

Each job is a function of a session and the database's folder, ``data_dir``, and returns a DataFrame. It never
changes that folder. Whatever it loads goes to the database in ``target_dir``, or without one to a new database in
the cluster's shared working folder. Where SQL can state a job's result, that SQL stands beside the job, in
DuckDB's dialect, and the tests hold the job against it.
"""
