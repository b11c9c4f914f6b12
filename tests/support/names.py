"""Reference implementation of Levenshtein distance."""

from os.path import commonprefix


def edit_distance(a, b, max_distance):
    """Return the Levenshtein distance, or ``max_distance + 1`` if it exceeds ``max_distance``."""
    if a == b:
        return 0
    if max_distance == 0 or abs(len(a) - len(b)) > max_distance:
        return max_distance + 1
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return 1 + min(
        edit_distance(x, y, max_distance - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )
