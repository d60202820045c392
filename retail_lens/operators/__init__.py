"""DataFrame -> DataFrame operators.

Operators take column names, never roles, and raise on a missing column.
None of them collects sales rows to the driver or runs Python per row.
"""
