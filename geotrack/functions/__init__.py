"""Column expressions: number text, WKT/WKB codecs, projection, measures and curve keys."""
