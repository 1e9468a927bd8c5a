"""Dashboard tables, computed for all saved filter selections at once."""
