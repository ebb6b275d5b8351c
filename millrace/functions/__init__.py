"""Column expression helpers that involve no shuffle or I/O."""
