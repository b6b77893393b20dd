"""Named queries and jobs: each takes a session and a data directory and returns a DataFrame.

Each is also a command of `python -m ledgermill`. They share these optional parameters:

output_dir   result directory to publish to; defaults to a new one under the shared directory
archive_dir  data or result directory with the archives to match against; defaults to `data_dir`
files_dir    directory of files to read instead of the data directory's file table
interval     trigger interval that keeps a stream running; by default, streams stop once all
             available data is processed
"""
