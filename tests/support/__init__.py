"""Test helpers and simple, unoptimized reference implementations of the library's computations."""
