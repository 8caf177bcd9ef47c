"""Test data builders and slow, easy-to-verify reference implementations of the library's computations."""
