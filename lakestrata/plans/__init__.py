"""Jobs of the redemption data lake; each takes a session and the landing root and returns a DataFrame."""
