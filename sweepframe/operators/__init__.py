"""Generic DataFrame operators for series, curves, fits and comparisons.

Every operator takes ``by``: grouping columns added to each group, window
partition and join, so one call handles many devices, tests or recordings.
"""
