"""Training corpus preparation: text cleaning, deduplication, mixing and sharding.

Nothing else in the library depends on this package.
"""
