"""Column-level helpers: distribution tails, money labels and text widths."""
