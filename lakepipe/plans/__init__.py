"""Whole jobs: each function takes a session and the folder of raw tables.

Every job reads the raw tables by name from ``tables_dir`` and returns a
lazy DataFrame; jobs that write tables put them under the session's shared
checkpoint folder (see ``lakepipe.workspace``) and return what reads back.
"""
