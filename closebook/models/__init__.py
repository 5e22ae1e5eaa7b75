"""Models trained on warehouse tables."""
