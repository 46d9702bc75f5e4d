"""DataFrame-to-DataFrame operators over readings, messages, models and points."""
