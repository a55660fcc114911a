"""Build the store from the sources and keep it up to date."""
