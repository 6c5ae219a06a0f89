"""Shared business rules for current booking state, flight legs and airport lookups."""
