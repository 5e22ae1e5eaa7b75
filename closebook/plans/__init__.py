"""Jobs that modify a warehouse. Each job composes operators and commits their results atomically."""
