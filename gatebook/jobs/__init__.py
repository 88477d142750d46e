"""Jobs that persist their results.

Each job writes a new version of its output directory and never modifies its input or an earlier
version, so it can be safely interrupted and rerun at any point.
"""
