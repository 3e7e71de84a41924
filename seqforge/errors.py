"""Exceptions raised when a job cannot produce a meaningful result."""


class SeqforgeError(Exception):
    """Base class for all errors raised by this package."""


class NoVectorsError(SeqforgeError):
    """The embedding input contains no valid vectors."""


class NoExamplesError(SeqforgeError):
    """The token input, or one of its splits, yields no training examples."""


class ModelError(SeqforgeError):
    """A model is missing, partially written or incompatible with the dictionary."""


class StorageError(SeqforgeError):
    """A required directory is not configured or not usable."""
