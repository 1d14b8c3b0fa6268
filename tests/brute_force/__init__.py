"""Brute-force reference implementations of the queries in plain Python. They share no code with the library.

Every function is named after its query, takes the input tables as lists of dicts and returns a list of tuples.
"""
