"""Vocabularies, word features and lexicon scores for tokenised documents."""
