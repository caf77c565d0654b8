"""Table-agnostic DataFrame operators: profiling, standardising, repairing,
integrity, audit and publishing.  None of them names a table or column of
the commerce feed; callers pass names in."""
