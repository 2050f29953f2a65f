"""Named jobs: each takes a session and the folder of the input tables."""
