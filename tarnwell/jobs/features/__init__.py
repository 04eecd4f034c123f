"""Jobs that compute feature rows."""
