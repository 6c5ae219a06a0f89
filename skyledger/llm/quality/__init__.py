"""An interpretable, rule-based document quality classifier built on text statistics."""
