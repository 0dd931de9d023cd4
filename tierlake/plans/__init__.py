"""Job plans: each module turns input tables into one area's results."""
