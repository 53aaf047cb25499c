"""Business logic: DataFrame transformations that are independent of input and output paths.

Arguments are named after the datasets returned by :mod:`placefill.sources.inputs`: ``locations`` keep their
source file's columns, ``loads`` are locations with standardized column names, ``entries`` are directory entries,
``lookups`` are lookup results and ``fetches`` are rows of a fetch log.
"""
