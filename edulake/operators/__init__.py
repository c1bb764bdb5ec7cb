"""Reusable DataFrame -> DataFrame operators. They know nothing about education data."""
