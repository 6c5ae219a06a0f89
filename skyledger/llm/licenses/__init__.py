"""License detection using ordered pattern-matching rules."""
