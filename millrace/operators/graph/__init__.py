"""Graph analytics over edge tables."""
