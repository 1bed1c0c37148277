"""Set size and overlap bounds for a Jaccard similarity threshold, in exact integer arithmetic."""

from fractions import Fraction
from typing import TypeVar

Count = TypeVar("Count")


class JaccardThreshold:
    """A Jaccard similarity threshold whose predicates accept integers, NumPy arrays or Spark long columns."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("a Jaccard threshold must lie above 0 and not above 1")
        self.shared, self.whole = (
            Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )

    def is_met(self, overlap: Count, size: Count, other_size: Count) -> Count:
        """Check whether two sets with this overlap meet the threshold, or could if ``overlap`` is an upper bound."""
        return overlap * (self.whole + self.shared) >= (size + other_size) * self.shared

    def admits_difference(
        self, min_difference: Count, size: Count, other_size: Count
    ) -> Count:
        """Check whether two sets can meet the threshold, given a lower bound on their symmetric difference size."""
        return min_difference * (self.whole + self.shared) <= (size + other_size) * (
            self.whole - self.shared
        )

    def admits_sizes(self, size: Count, other_size: Count) -> Count:
        """Apply the length filter: check whether the set sizes are close enough to meet the threshold."""
        return (size * self.whole >= other_size * self.shared) & (
            other_size * self.whole >= size * self.shared
        )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap with any similar set, which is also the minimum size of such a set."""
        return -(-size * self.shared // self.whole)
