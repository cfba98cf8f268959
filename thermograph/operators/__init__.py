"""Lazy ``DataFrame -> DataFrame`` operators over readings and documents."""
