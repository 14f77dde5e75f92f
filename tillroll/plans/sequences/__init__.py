"""Query plans for the integer sequences in ``seq_values``."""
