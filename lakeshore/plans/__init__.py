"""End-to-end jobs over a folder of input tables.

Each ``run_*`` function takes a session and the folder holding the input
tables and returns the job's main result as a DataFrame. Jobs that write
layers put them in a new folder under the shared checkpoint folder and
return the result read back from what they wrote.
"""
