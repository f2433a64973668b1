"""DataFrame -> DataFrame operators; each works on static and streaming input."""
