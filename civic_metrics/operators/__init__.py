"""Generic DataFrame operators, independent of any dashboard.

Order-sensitive operators take an ordering column, and none assumes a uniform key distribution.
"""
