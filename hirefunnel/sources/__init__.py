"""Parse manually maintained spreadsheets and Markdown files into typed rows."""
