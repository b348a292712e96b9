"""Exceptions raised by the library."""

from collections.abc import Collection


class DocsheafError(Exception):
    """Base class of all library errors."""


class SettingsError(DocsheafError, ValueError):
    """An option, pattern or field name is invalid."""


class TypeConflictError(DocsheafError):
    """A field has incompatible types, such as string and numeric."""


class MissingResourceError(DocsheafError):
    """A required resource does not exist."""


class ResourceExistsError(DocsheafError):
    """The target of a save in ``error`` mode already contains documents."""


class RejectedRowError(DocsheafError):
    """A row cannot be written and the policy is to abort. Nothing has been written."""


class MissingFieldError(SettingsError):
    """A requested field is missing from all documents and the policy is strict."""


class SnapshotError(DocsheafError):
    """A snapshot is missing, is incomplete or already exists."""


class ConcurrentWriteError(DocsheafError):
    """A concurrent writer modified the same documents first. The failed write has no effect."""


def check_choice(setting_name: str, value: object, choices: Collection[str]) -> None:
    """Raise ``SettingsError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise SettingsError(
            f"unknown {setting_name} {value!r}; choose from {', '.join(choices)}"
        )
