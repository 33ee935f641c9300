"""Reading, creating, appending to and replacing tables."""
