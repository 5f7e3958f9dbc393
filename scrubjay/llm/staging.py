"""Helpers shared by the operators of this subpackage."""

from scrubjay.session import ship_package, stage

__all__ = ["ship_package", "stage"]
