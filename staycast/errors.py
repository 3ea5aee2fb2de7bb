"""Exceptions for expected job failures."""


class StaycastError(Exception):
    """A job cannot continue with the given input or configuration."""


class InputError(StaycastError):
    """An input is unreadable, is missing a required column or violates a key constraint."""


class TooLargeError(StaycastError):
    """A table that must fit in one process, such as a model's terms, exceeds its size limit."""
