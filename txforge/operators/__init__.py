"""DataFrame-to-DataFrame operators.

All operators handle data skew, where one key, location or duplicated row makes up much of the data.
"""
