"""Named queries over a lake folder: each takes (spark, root) and returns a DataFrame."""
