"""A suffix automaton over words: every run of words seen so far, and who had it first."""

from __future__ import annotations


class SuffixAutomaton:
    """Recognises every run of consecutive words of the added texts.

    Texts are added in ascending order of their owner, so the owner that a
    state gets when it is made is the smallest one that has its runs.
    """

    def __init__(self) -> None:
        self._next: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._owner = [-1]

    def _state(self, follow: dict[bytes, int], link: int, length: int, owner: int) -> int:
        self._next.append(follow)
        self._link.append(link)
        self._length.append(length)
        self._owner.append(owner)
        return len(self._link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly the runs of ``state`` plus ``word``, parted from longer ones if need be."""
        target, length = self._next[state][word], self._length[state] + 1
        if self._length[target] == length:
            return target
        part = self._state(dict(self._next[target]), self._link[target], length, self._owner[target])
        self._link[target] = part
        while state != -1 and self._next[state].get(word) == target:
            self._next[state][word] = part
            state = self._link[state]
        return part

    def add(self, words: list[bytes], owner: int) -> None:
        """Add one text."""
        last = 0
        for word in words:
            if word in self._next[last]:
                last = self._split(last, word)
                continue
            new = self._state({}, 0, self._length[last] + 1, owner)
            while last != -1 and word not in self._next[last]:
                self._next[last][word] = new
                last = self._link[last]
            if last != -1:
                self._link[new] = self._split(last, word)
            last = new

    def first_owners(self, words: list[bytes], window: int) -> list[int | None]:
        """For each run of ``window`` words of a text, the smallest owner that has it, else None.

        Follows the matching statistics: at every word, the longest run ending
        there that the automaton knows.
        """
        owners: list[int | None] = []
        state = length = 0
        for place, word in enumerate(words, 1):
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state = self._next[state][word]
                length += 1
            if place < window:
                continue
            if length < window:
                owners.append(None)
                continue
            while self._length[self._link[state]] >= window:
                state = self._link[state]
                length = self._length[state]
            owners.append(self._owner[state])
        return owners
