"""Reports on genres, titles, movies, users and tags in the movie model.

Where possible, ratings are aggregated per movie before any join to avoid skew. This uses map-side
partial aggregation, so even a movie with a third of all ratings enters the joins as one row.
"""
