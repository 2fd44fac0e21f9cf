"""What a Python worker remembers between tasks, within bounds.

Spark reuses Python workers from stage to stage. ``for_process`` keeps one model per
process, whatever operators run in it, so the memory of a finished stage goes as soon
as the next stage brings a model of its own.
"""

from __future__ import annotations

_current: dict[tuple, object] = {}


def for_process(build, *settings):
    """``build(*settings)``, built once for all tasks of this process until another
    model is asked for, which takes its place."""
    wanted = (build, settings)
    if wanted not in _current:
        _current.clear()
        _current[wanted] = build(*settings)
    return _current[wanted]


class Memory(dict):
    """Results of a function by argument, for values that repeat in a text corpus. At
    ``limit`` results it forgets the later half: frequent values come early."""

    def __init__(self, function, limit: int):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.forget()
        found = self[key] = self.function(key)
        return found

    def forget(self) -> None:
        for _ in range(len(self) - self.limit // 2):
            self.popitem()
