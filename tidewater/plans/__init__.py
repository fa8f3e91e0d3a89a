"""Jobs: each function reads the stored tables in a folder and returns its result DataFrame.

Jobs that own outputs (per-category tables, ratings CSV, exports) write them to the
folder they are given, or, when run as a query, to a fresh folder under the
session's shared checkpoint folder, and return what they wrote, read back.
"""
