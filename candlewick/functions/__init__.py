"""Column-level building blocks: time arithmetic, byte codecs, feed parsing."""
