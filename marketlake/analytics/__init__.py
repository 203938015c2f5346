"""Reports and derived tables over canonical trades, snapshots and market versions.

Every function takes DataFrames, so it works on both stored tables and newly validated rows.
"""
