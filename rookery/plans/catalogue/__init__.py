"""Analysis of a catalogue of movies and TV shows."""
