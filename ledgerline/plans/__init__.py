"""Jobs and reports over a folder of tables: each takes (spark, folder) and returns a DataFrame.

Constants ending in ``_SQL`` state, in plain SQL over the same tables, what the
query next to them returns; the tests compare the two.
"""
