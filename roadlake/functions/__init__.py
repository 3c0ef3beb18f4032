"""Column-level building blocks: codecs, geometry and text rules (all JVM built-ins)."""
