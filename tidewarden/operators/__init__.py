"""Quality rules, load modes, change history and partition loads."""
