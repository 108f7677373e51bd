"""Jobs that replay recorded tables through the streaming queries."""
