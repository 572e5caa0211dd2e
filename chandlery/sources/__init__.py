"""Data sources and sinks: landing files and their decoders, lake tables, topics and databases."""
