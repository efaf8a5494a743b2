"""Sources and sinks for messages, posts and results."""
