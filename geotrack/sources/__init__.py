"""Readers: tables with explicit schemas, CSV text, dated feeds, GeoParquet and JDBC."""
