"""Named jobs: each reads the raw tables under a root folder and returns a DataFrame."""
