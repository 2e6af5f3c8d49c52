"""Typed reads of JSON values held as VARIANT."""
