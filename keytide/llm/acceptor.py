"""A minimised acceptor of a set of words, and the pairs that are one edit apart."""

from __future__ import annotations

from collections.abc import Iterator


class Acceptor:
    """The smallest deterministic automaton that accepts exactly the given words.

    ``edges[state]`` maps letters to states, ``final[state]`` tells whether a word may
    end there. States with the same continuations are one state.
    """

    def __init__(self, words: list[str]):
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]
        previous = ""
        for word in sorted(set(words)):
            shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
            self._close(path, previous, shared)
            path += [({}, False) for _ in word[shared:]]
            path[-1] = (path[-1][0], True)
            previous = word
        self._close(path, previous, 0)
        self.start = self._state(*path[0])

    def _state(self, edges: dict[str, int], final: bool) -> int:
        state = self._known.setdefault((final, *edges.items()), len(self.edges))
        if state == len(self.edges):
            self.edges.append(edges)
            self.final.append(final)
        return state

    def _close(self, path: list, word: str, depth: int) -> None:
        """Settle the states of ``word`` beyond its first ``depth`` letters."""
        while len(path) - 1 > depth:
            state = self._state(*path.pop())
            path[-1][0][word[len(path) - 1]] = state

    def common_endings(self, p: int, q: int) -> Iterator[str]:
        """What both states accept."""
        open_ = [(p, q, "")]
        while open_:
            p, q, read = open_.pop()
            if self.final[p] and self.final[q]:
                yield read
            for letter in self.edges[p].keys() & self.edges[q].keys():
                open_.append((self.edges[p][letter], self.edges[q][letter], read + letter))

    def one_edit_pairs(self) -> Iterator[tuple[int, str, str]]:
        """Every pair of words that differ in one letter or by one letter more, once:
        the position where they part, and the two words, the longer one first.

        This is the acceptor composed with a transducer that makes one edit and with
        the acceptor again. Until the edit both copies are in one state; after it they
        read the same letters.
        """
        open_ = [(self.start, "")]
        while open_:
            state, read = open_.pop()
            letters = list(self.edges[state].items())
            for n, (letter, after) in enumerate(letters):
                open_.append((after, read + letter))
                for other, beside in letters[n + 1 :]:
                    for ending in self.common_endings(after, beside):
                        yield len(read), read + letter + ending, read + other + ending
                for ending in self.common_endings(after, state):
                    if not ending.startswith(letter):  # else the words part further on
                        yield len(read), read + letter + ending, read + ending
