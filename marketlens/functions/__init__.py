"""Column-level functions: text parsing, banding, exact rounding and text normalisation."""
