"""A per-worker memory of results that are asked for again and again."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Results of ``compute`` by argument, worked out on first use.

    Words of a corpus repeat, so most look-ups find their result. At most
    ``most`` results are held, which bounds a worker's memory whatever the
    vocabulary: when half of them are new, those not used meanwhile go.
    Arguments longer than ``longest`` are not kept.
    """

    def __init__(self, compute: Callable, most: int, longest: int = 100):
        super().__init__()
        self.compute, self.half, self.longest = compute, most // 2, longest
        self.before: dict = {}

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.compute(key)
        if len(self) >= self.half:
            self.before = dict(self)
            self.clear()
        result = self.before.get(key)
        if result is None:
            result = self.compute(key)
        self[key] = result
        return result
