"""Analytics on the consolidated price series."""
