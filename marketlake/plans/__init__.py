"""End-to-end jobs: each is a function of (session, folder of tables) returning a DataFrame."""
