"""Text scoring with count-based n-gram language models trained on the corpus."""
