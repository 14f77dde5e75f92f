"""Column expressions that use only built-in Spark functions.

None of them raises on invalid input or depends on the session time zone or ANSI mode.
"""
