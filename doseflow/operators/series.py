"""Fits over one short, ordered series, such as the days of an area.

Spark reduces the rows to one value per day and hands each series to one of these functions;
a series is as long as the calendar, however many rows stand behind it.
"""

from __future__ import annotations

import math

import numpy as np


def rising_fit(values: np.ndarray) -> np.ndarray:
    """The series that never falls and is nearest to whole ``values`` in least squares.

    Neighbouring blocks whose means fall are merged until none do.  Means are compared as
    exact fractions.
    """
    total: list[int] = []
    size: list[int] = []
    for value in values.tolist():
        total.append(value)
        size.append(1)
        while len(total) > 1 and total[-2] * size[-1] > total[-1] * size[-2]:
            last, count = total.pop(), size.pop()
            total[-1] += last
            size[-1] += count
    return np.repeat([t / s for t, s in zip(total, size)], size)


class LineCosts:
    """Least-squares lines over any stretch of a series, from running sums."""

    def __init__(self, values: np.ndarray):
        # Extended precision keeps whole sums up to 2**64 exact.
        y, x = values.astype(np.longdouble), np.arange(len(values), dtype=np.longdouble)
        self.sums = [np.concatenate([[0], np.cumsum(v)]) for v in (y, x * y, y * y)]

    def fit(self, first: int, end: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(cost, value at ``first``, slope) of the lines over first .. end - 1."""
        n = np.asarray(end - first, dtype=np.longdouble)
        y, xy, yy = (s[end] - s[first] for s in self.sums)
        middle = (n - 1) / 2
        spread = n * (n * n - 1) / 12
        along = xy - first * y - middle * y
        slope = np.where(n > 1, along / np.where(n > 1, spread, 1), 0)
        cost = np.maximum(yy - y * y / n - slope * along, 0)
        return cost, y / n - slope * middle, slope


def split_into_lines(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """First places of the stretches, each with its own line, that cost the least in total.

    A stretch has at least ``least`` places; every further stretch costs ``penalty``.  Of
    equally cheap ways, the one with the fewest stretches wins, then the one that splits
    earliest.  Works from the end: the best way to go on from each place is found once, and
    an end that cannot win any more is not tried again.
    """
    n, lines = len(values), LineCosts(values)
    if n < 2 * least:
        return [0]
    slack = 1e-10 * float(lines.fit(0, n)[0]) + 1e-9
    best, splits, follow = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    best[n], splits[n] = -penalty, -1
    ends, last_use = np.array([n]), np.zeros(n + 1, dtype=int)
    for first in range(n - least, -1, -1):
        if first + least <= n - least:
            ends = np.append(ends, first + least)
        ends = ends[last_use[ends] <= first]
        cost = lines.fit(first, ends)[0].astype(float)
        total = cost + best[ends] + penalty
        near = ends[total <= total.min() + slack]
        chosen = near[np.lexsort((near, splits[near]))[0]]
        best[first], splits[first], follow[first] = total.min(), splits[chosen] + 1, chosen
        # Going on from here beats passing it by, for all stretches that may end here.
        beaten = ends[cost + best[ends] > best[first] + slack]
        last_use[beaten] = np.maximum(last_use[beaten], first - least + 1)
    starts, at = [0], follow[0]
    while at < n:
        starts.append(int(at))
        at = follow[at]
    return starts


def redrawn_forecasts(days: np.ndarray, values: np.ndarray, draws: int, seed: list[int]) -> np.ndarray:
    """Least-squares values at day 0 when every day gets a random weight (Poisson, mean 1).

    Draws that leave fewer than two days are left out.
    """
    weights = np.random.default_rng(seed).poisson(1.0, (draws, len(days))).astype(np.float64)
    weights = weights[(weights > 0).sum(axis=1) > 1]
    n, x, y, xx, xy = (weights @ np.stack([np.ones(len(days)), days, values, days * days, days * values]).T).T
    return (y * xx - x * xy) / (n * xx - x * x)


class PairSlopes:
    """Slopes of all pairs of points on different days, counted and selected without listing them.

    Points are whole numbers: ``day``, ``value`` and ``copies`` of that point.  Sorted by day
    and value, the partners of a point whose slope stays below a bound lie next to each other
    on each day, so a count takes one search per point and day.
    """

    def __init__(self, day: np.ndarray, value: np.ndarray, copies: np.ndarray):
        order = np.lexsort((value, day))
        self.day, self.value, self.copies = day[order] - day.min(), value[order], copies[order]
        self.least, self.range = int(value.min()), int(value.max() - value.min())
        self.keys = self.day * (self.range + 2) + self.value - self.least
        self.running = np.concatenate([[0], np.cumsum(self.copies)])
        self.total = self.count(self.range + 1)

    def _partners(self, gap: int, slope: float) -> tuple[int, np.ndarray]:
        """How many points have a day ``gap`` later, and for each the end of partners up to a slope."""
        own = np.searchsorted(self.day, self.day[-1] - gap, side="right")
        most = np.clip(self.value[:own] - self.least + math.floor(slope * gap), -1, self.range)
        return own, np.searchsorted(self.keys, (self.day[:own] + gap) * (self.range + 2) + most, side="right")

    def count(self, slope: float) -> int:
        """Pairs with a slope of at most ``slope``."""
        found = 0
        for gap in range(1, int(self.day[-1]) + 1):
            own, end = self._partners(gap, slope)
            first = np.searchsorted(self.day, self.day[:own] + gap)
            found += int((self.copies[:own] * (self.running[np.maximum(end, first)] - self.running[first])).sum())
        return found

    def between(self, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """(slope, copies) of the pairs above ``low`` and up to ``high``."""
        slopes, copies = [np.empty(0)], [np.empty(0, np.int64)]
        for gap in range(1, int(self.day[-1]) + 1):
            own, first = self._partners(gap, low)
            number = self._partners(gap, high)[1] - first
            left = np.repeat(np.arange(own), number)
            right = np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)
            slopes.append((self.value[right] - self.value[left]) / gap)
            copies.append(self.copies[left] * self.copies[right])
        return np.concatenate(slopes), np.concatenate(copies)

    def ranked(self, rank: int, listed: int) -> float:
        """The slope of a rank, from 1; a range of at most ``listed`` pairs is narrowed down first."""
        low, high, below, upto = -self.range - 1.0, self.range + 1.0, 0, self.total
        a, b = np.random.default_rng(1).choice(len(self.day), (2, 20_000), p=self.copies / self.copies.sum())
        apart = self.day[a] != self.day[b]
        seen = (self.value[a] - self.value[b])[apart] / (self.day[a] - self.day[b])[apart]
        guesses = [float(g) for g in np.quantile(seen, np.clip(rank / self.total + np.array([0.02, -0.02]), 0, 1))] if len(seen) else []
        while upto - below > listed:
            guess = guesses.pop() if guesses else (low + high) / 2
            if not low < guess < high:
                if (low + high) / 2 in (low, high):
                    return high
                continue
            found = self.count(guess)
            if found < rank:
                low, below = guess, found
            else:
                high, upto = guess, found
        return weighted_rank(*self.between(low, high), rank - below)


def weighted_rank(values: np.ndarray, copies: np.ndarray, rank: int) -> float:
    order = np.argsort(values, kind="stable")
    return float(values[order][np.searchsorted(np.cumsum(copies[order]), rank)])


def median_line(day: np.ndarray, value: np.ndarray, copies: np.ndarray, listed: int = 5_000_000) -> tuple[float, float] | None:
    """(slope, value at day 0): the median slope of all pairs of points, and the median rest.

    A few wrong points don't move it, as up to about a quarter of them may be off.  None if
    all points lie on one day.
    """
    pairs = PairSlopes(day, value, copies)
    if not pairs.total:
        return None
    middle = {(pairs.total + 1) // 2, pairs.total // 2 + 1}
    slope = sum(pairs.ranked(rank, listed) for rank in middle) / len(middle)
    rest, n = value - slope * day, int(copies.sum())
    middle = {(n + 1) // 2, n // 2 + 1}
    return slope, sum(weighted_rank(rest, copies, rank) for rank in middle) / len(middle)
